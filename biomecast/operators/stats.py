"""Exact quantiles, box-plot statistics, histograms and kernel densities.

Quantiles are read from ranks rather than from a holistic aggregate that
would hold a whole group in memory: values are ranked with the bucketed
row number, the two order statistics around ``1 + (n - 1) p`` are joined
back, and interpolated linearly. Groups may also carry implicit zeros
(absent taxa count as 0) without materialising them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.operators.ranking import bucketed_row_number


def order_statistics(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     resolution: float, sizes: DataFrame | None = None) -> DataFrame:
    """Linearly interpolated quantiles ``q_<i>`` of ``value`` per group.

    ``resolution`` sets the rank buckets (``floor(value * resolution)``).
    With ``sizes`` (keys plus ``n``), each group has ``n`` values of which
    the rows given are the largest and the rest are zeros; all given values
    must then be >= 0.
    """
    keys = list(keys)
    ranked = bucketed_row_number(values, keys, [F.col(value)],
                                 F.floor(F.col(value) * resolution), name="_rank")
    given = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
    if sizes is None:
        groups = given.withColumn("n", F.col("_k"))
    else:
        groups = sizes.select(*keys, "n").join(given, keys, "left").fillna(0, ["_k"])
    zeros = F.col("n") - F.col("_k")
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    pos = F.lit(1.0) + (F.col("n") - 1) * F.col("p")
    targets = (groups.where(F.col("n") > 0)
                     .select(*keys, "n", "_k", F.inline(wanted))
                     .withColumn("_lo", F.floor(pos).cast("long"))
                     .withColumn("_hi", F.ceil(pos).cast("long"))
                     .withColumn("_frac", pos - F.col("_lo"))
                     .withColumn("_z", zeros))
    # All values are on this side, so it must not be broadcast to the few wanted ranks.
    at = ranked.select(*keys, "_rank", F.col(value).alias("_v")).hint("merge")

    def pick(which: str) -> DataFrame:
        rank_in_given = F.col(which) - F.col("_z")
        return (targets.withColumn("_rank", rank_in_given)
                       .join(at, [*keys, "_rank"], "left")
                       .select(*keys, "qi", F.when(rank_in_given <= 0, F.lit(0.0))
                               .otherwise(F.col("_v")).alias(f"v{which}"), "_frac"))

    lo, hi = pick("_lo"), pick("_hi").drop("_frac")
    q = (lo.join(hi, [*keys, "qi"])
           .select(*keys, "qi", (F.col("v_lo") + F.col("_frac") * (F.col("v_hi") - F.col("v_lo"))).alias("q")))
    return q.groupBy(*keys).agg(*[F.max(F.when(F.col("qi") == i, F.col("q"))).alias(f"q_{i}")
                                  for i in range(len(probs))])


def boxplot_stats(values: DataFrame, keys: Sequence[str], value: str, sizes: DataFrame,
                  resolution: float = 100.0) -> DataFrame:
    """Quartiles, whiskers at the last values within 1.5 IQR, outliers and mean.

    ``values`` hold the non-zero values; ``sizes`` gives each group's total
    number of values, the missing ones being zeros.
    """
    keys = list(keys)
    q = order_statistics(values, keys, value, [0.25, 0.5, 0.75], resolution, sizes)
    stats = (q.join(sizes.select(*keys, "n"), keys)
              .withColumn("_iqr", F.col("q_2") - F.col("q_0"))
              .withColumn("_lf", F.col("q_0") - 1.5 * F.col("_iqr"))
              .withColumn("_uf", F.col("q_2") + 1.5 * F.col("_iqr")))
    v = F.col(value)
    inside = (v >= F.col("_lf")) & (v <= F.col("_uf"))
    agg = (values.join(stats.select(*keys, "_lf", "_uf"), keys)
                 .groupBy(*keys)
                 .agg(F.min(F.when(inside, v)).alias("_lo"), F.max(F.when(inside, v)).alias("_hi"),
                      F.count(F.when(~inside, 1)).alias("_out"), F.sum(v).alias("_sum"),
                      F.count(F.lit(1)).alias("_k")))
    out = stats.join(agg, keys, "left").fillna(0, ["_out", "_k"])
    zeros = F.col("n") - F.col("_k")
    zero_inside = (zeros > 0) & (F.col("_lf") <= 0) & (F.col("_uf") >= 0)
    lower = F.when(zero_inside, F.lit(0.0)).otherwise(F.col("_lo"))
    upper = F.when(zero_inside, F.greatest(F.coalesce(F.col("_hi"), F.lit(0.0)), F.lit(0.0))).otherwise(F.col("_hi"))
    n_out = F.col("_out") + F.when((zeros > 0) & ~zero_inside, zeros).otherwise(0)
    return out.select(*keys, F.col("q_0").alias("q1"), F.col("q_1").alias("median"),
                      F.col("q_2").alias("q3"), lower.alias("lower_whisker"), upper.alias("upper_whisker"),
                      n_out.cast("long").alias("n_outliers"),
                      (F.coalesce(F.col("_sum"), F.lit(0.0)) / F.col("n")).alias("mean"))


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """Counts over ``bins`` equal bins of ``[min, max]``, the maximum in the last bin."""
    spark = df.sparkSession
    r = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if r["lo"] is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"),
                           F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    lo, hi = float(r["lo"]), float(r["hi"])
    width = (hi - lo) / bins
    if hi > lo:
        b = F.least(F.floor((F.col(col) - lo) / (hi - lo) * bins) + 1, F.lit(bins))
    else:
        b = F.lit(1)
    counts = df.where(F.col(col).isNotNull()).groupBy(b.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    return (grid.join(counts, "bin", "left")
                .select("bin", (F.lit(lo) + (F.col("bin") - 1) * width).alias("lower"),
                        (F.lit(lo) + F.col("bin") * width).alias("upper"),
                        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


# Values are paired with the whole grid in chunks of this many rows, which
# bounds a task's working memory to chunk x points doubles.
KDE_CHUNK_ROWS = 2048
_SQRT_2PI = (2 * 3.141592653589793) ** 0.5


def _kernel_sums(curve_keys: list[str], value: str, points: int):
    """Per Arrow batch, the weighted kernel sums of every curve it holds at each grid point."""

    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            parts = []
            for key, g in pdf.groupby(curve_keys, sort=False, dropna=False):
                lo, hi, h = float(g["_min"].iat[0]), float(g["_max"].iat[0]), float(g["_h"].iat[0])
                grid = lo + np.arange(points) * (hi - lo) / (points - 1)
                v = g[value].to_numpy(dtype="float64")
                w = g["_w"].to_numpy(dtype="float64")
                sums = np.zeros(points)
                for at in range(0, len(v), KDE_CHUNK_ROWS):
                    u = (grid[None, :] - v[at:at + KDE_CHUNK_ROWS, None]) / h
                    sums += (w[at:at + KDE_CHUNK_ROWS, None] * (np.exp(-0.5 * u * u) / _SQRT_2PI)).sum(axis=0)
                key = key if isinstance(key, tuple) else (key,)
                part = pd.DataFrame({k: [kv] * points for k, kv in zip(curve_keys, key)})
                part["point"] = np.arange(1, points + 1, dtype="int32")
                part["_s"] = sums
                parts.append(part)
            yield pd.concat(parts, ignore_index=True)

    return run


def gaussian_kde(values: DataFrame, keys: Sequence[str], curve_keys: Sequence[str], value: str,
                 points: int, resolution: float) -> DataFrame:
    """Gaussian kernel density of ``value`` per ``curve_keys`` group, on a grid per ``keys`` group.

    The grid spans the ``keys`` group's range in ``points`` steps. Bandwidth
    ``0.9 * min(sd, iqr / 1.34) * n^(-1/5)``, with ``sd`` alone when the IQR is
    0; groups with fewer than two distinct values give no curve. Identical
    values are counted once with a weight. The sum over values is exact: each
    Arrow batch of distinct values adds its kernels at every grid point with
    NumPy, and the partial sums are added up per curve and point.
    """
    keys, curve_keys = list(keys), list(curve_keys)
    ranges = values.groupBy(*keys).agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    moments = values.groupBy(*curve_keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_sd"),
        F.count_distinct(value).alias("_distinct"))
    quart = order_statistics(values, curve_keys, value, [0.25, 0.75], resolution)
    iqr = F.col("q_1") - F.col("q_0")
    spread = F.when(iqr > 0, F.least(F.col("_sd"), iqr / 1.34)).otherwise(F.col("_sd"))
    bw = (moments.where(F.col("_distinct") >= 2).join(quart, curve_keys)
                 .select(*curve_keys, "_n", (0.9 * spread * F.pow(F.col("_n"), -0.2)).alias("_h")))
    weighted = values.groupBy(*curve_keys, value).agg(F.count(F.lit(1)).alias("_w"))
    # One row per curve (at most a few per group), so both parameter tables
    # are broadcast and the values keep their spread over tasks.
    params = F.broadcast(bw.join(ranges, keys))
    rows = weighted.join(params, curve_keys).select(*curve_keys, value, "_w", "_h", "_min", "_max")
    fields = {f.name: f.dataType.simpleString() for f in values.schema.fields}
    schema = ", ".join([f"{k} {fields[k]}" for k in curve_keys] + ["point int", "_s double"])
    sums = (rows.mapInPandas(_kernel_sums(curve_keys, value, points), schema)
                .groupBy(*curve_keys, "point").agg(F.sum("_s").alias("_s")))
    x = F.col("_min") + (F.col("point") - 1) * (F.col("_max") - F.col("_min")) / (points - 1)
    return (sums.join(params, curve_keys)
                .select(*curve_keys, F.col("point").cast("int"), x.alias("x"),
                        (F.col("_s") / (F.col("_n") * F.col("_h"))).alias("density")))
