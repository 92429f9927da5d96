"""Ranks, running totals and group extremes that hold up under skewed groups.

A window partitioned by a group key puts the whole group in one task. When a
group can hold a large share of all rows (one biome, one ordered biome pair,
one long core), the functions here split each group into ordered buckets:
bucket sizes or totals are aggregated (partial aggregation, tiny result),
turned into per-bucket offsets by a window over that small table, and each
bucket then ranks or sums only its own rows. The result is exact and no task
holds more than one bucket of one group.

The table of buckets grows with the data, so it is merged with the rows, which
are in its order already, and never broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_bucket"
_OFFSET = "_offset"


def bucketed_row_number(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                        bucket: Column, name: str = "rn") -> DataFrame:
    """``row_number()`` within ``partition_cols`` in ``order_cols`` order.

    ``bucket`` must be non-decreasing along ``order_cols`` and never null.
    Partition columns must not be null.
    """
    parts = list(partition_cols)
    d = df.withColumn(_BUCKET, bucket)
    sizes = d.groupBy(*parts, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*parts, _BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    local = Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols)
    return (d.withColumn(name, F.row_number().over(local))
             .join(offsets.hint("merge"), [*parts, _BUCKET])
             .withColumn(name, (F.col(name) + F.col(_OFFSET)).cast("long"))
             .drop(_BUCKET, _OFFSET))


def bucketed_running_sum(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                         bucket: Column, value_cols: Sequence[str],
                         prefix: str = "cum_") -> DataFrame:
    """Inclusive running sums of ``value_cols`` within ``partition_cols``.

    Rows are ordered by ``order_cols``; ``bucket`` must be non-decreasing in
    that order and never null. Adds ``<prefix><value>`` columns.
    """
    parts = list(partition_cols)
    d = df.withColumn(_BUCKET, bucket)
    totals = d.groupBy(*parts, _BUCKET).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *parts, _BUCKET,
        *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in value_cols])
    local = (Window.partitionBy(*parts, _BUCKET).orderBy(*order_cols)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = d
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.sum(v).over(local))
    out = out.join(offsets.hint("merge"), [*parts, _BUCKET])
    for v in value_cols:
        out = out.withColumn(f"{prefix}{v}", F.col(f"{prefix}{v}") + F.col(f"_o_{v}"))
    return out.drop(_BUCKET, *[f"_o_{v}" for v in value_cols])


# Rows that tie in a value are told apart by blocks of this many ids (as a power of two).
TIE_BLOCK_BITS = 16
MOST_BORDERS = 10_000


def with_place(df: DataFrame, value: str, tie_id: Column, bucket_rows: int = 1 << 18) -> DataFrame:
    """Add ``_place``: buckets that never decrease in ``value`` (nulls last), then ``tie_id`` order.

    The borders are quantiles of the data, so no bucket holds much more than
    ``bucket_rows`` rows (beyond ``MOST_BORDERS`` buckets they grow), whatever
    the values' range. A value so common that it
    is a border itself, and missing values, are split by blocks of ``tie_id``.
    """
    v = F.col(value)
    number = v.isNotNull() & ~F.isnan(v)
    n = min(df.where(number).count() // bucket_rows, MOST_BORDERS)
    found = df.where(number).agg(F.percentile_approx(value, [k / (n + 1) for k in range(1, n + 1)], 10 * (n + 1))).first()[0] if n else None
    borders = [float("-inf"), *sorted(set(found or ()))]
    last = len(borders)
    if last > 1:
        df = (Bucketizer(splits=[*borders, float("inf")], inputCol="_known", outputCol="_bin", handleInvalid="keep")
              .transform(df.withColumn("_known", F.when(number, v).otherwise(F.lit(float("nan"))))).drop("_known"))
    else:
        df = df.withColumn("_bin", F.when(number, F.lit(0)).otherwise(F.lit(last)))
    # In each bin its lower border comes first; of the missing values, those that are no numbers do.
    border = F.get(F.array(*[F.lit(b) for b in borders]), F.col("_bin").cast("int"))
    ties = ~number | (v == border)
    later = F.when(number, v != border).otherwise(v.isNull())
    block = F.when(ties, F.greatest(F.shiftright(F.coalesce(tie_id, F.lit(0)).cast("long"), TIE_BLOCK_BITS), F.lit(0))).otherwise(F.lit(0))
    step = 2 * F.col("_bin").cast("long") + later.cast("long")
    return df.withColumn("_place", step * F.lit(1 << 40) + block).drop("_bin")


def rows_at_group_max(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Every row whose ``col`` equals its group's maximum (ties all kept).

    The maximum comes from a partially aggregated ``groupBy``, so a large
    group never sits in one window partition.
    """
    best = df.groupBy(*keys).agg(F.max(col).alias("_best"))
    return (df.join(best, list(keys))
              .where(F.col(col) == F.col("_best"))
              .drop("_best"))


def rows_at_group_min(df: DataFrame, keys: Sequence[str], col: str) -> DataFrame:
    """Every row whose ``col`` equals its group's minimum (ties all kept)."""
    best = df.groupBy(*keys).agg(F.min(col).alias("_best"))
    return (df.join(best, list(keys))
              .where(F.col(col) == F.col("_best"))
              .drop("_best"))


def modal_value(df: DataFrame, keys: Sequence[str], value: str, weight_id: str,
                out: str) -> DataFrame:
    """Most frequent ``value`` per group, counting distinct ``weight_id``.

    Ties go to the value first in byte order. Two partial aggregations, so a
    huge group is reduced map-side before any shuffle.
    """
    per_value = (df.select(*keys, value, weight_id).distinct()
                   .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_n")))
    # The smallest (-count, value) struct is the most frequent, byte-order-first value.
    pick = F.min(F.struct((-F.col("_n")).alias("neg"), F.col(value).alias("v")))
    return per_value.groupBy(*keys).agg(pick.alias("_pick")).select(*keys, F.col("_pick.v").alias(out))


def bucketed_lag(df: DataFrame, partition_cols: Sequence[str], order_col: str, value_col: str,
                 bucket: Column, out: str, cyclic: bool = False) -> DataFrame:
    """``lag(value_col)`` within ``partition_cols`` in ``order_col`` order (values unique).

    Each bucket lags its own rows; the first row of a bucket takes the last
    value of the nearest earlier bucket, found by a window over the small
    table of bucket ends. ``bucket`` must be non-decreasing in ``order_col``.
    With ``cyclic`` the group's first row takes the group's last value (the
    previous vertex of a closed ring), instead of null.
    """
    parts = list(partition_cols)
    d = df.withColumn(_BUCKET, bucket)
    local = Window.partitionBy(*parts, _BUCKET).orderBy(order_col)
    d = (d.withColumn(out, F.lag(value_col).over(local))
          .withColumn("_first", F.row_number().over(local) == 1))
    ends = d.groupBy(*parts, _BUCKET).agg(F.max_by(value_col, order_col).alias("_last"))
    before = Window.partitionBy(*parts).orderBy(_BUCKET)
    carry_value = F.lag("_last").over(before)
    if cyclic:
        whole = before.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        carry_value = F.coalesce(carry_value, F.last("_last").over(whole))
    carry = ends.select(*parts, _BUCKET, carry_value.alias("_carry"))
    return (d.join(carry.hint("merge"), [*parts, _BUCKET])
             .withColumn(out, F.when(F.col("_first"), F.col("_carry")).otherwise(F.col(out)))
             .drop(_BUCKET, "_first", "_carry"))


def bucketed_fill(df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column],
                  bucket: Column, value: Column, out: str) -> DataFrame:
    """Running ``last(value, ignorenulls=True)`` within ``partition_cols`` (a forward fill).

    ``order_cols`` are ascending expressions (negate them to fill the other
    way) that order rows uniquely; ``bucket`` must be non-decreasing along
    them. Each bucket fills its own rows; rows before the bucket's first
    value take the last value of the earlier buckets, found by a window over
    the small table of bucket ends.
    """
    parts = list(partition_cols)
    keys = [c.alias(f"_k{i}") for i, c in enumerate(order_cols)]
    d = df.withColumn(_BUCKET, bucket).withColumn("_v", value).withColumn("_key", F.struct(*keys))
    local = (Window.partitionBy(*parts, _BUCKET).orderBy("_key")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    d = d.withColumn(out, F.last("_v", ignorenulls=True).over(local))
    ends = (d.where(F.col("_v").isNotNull())
             .groupBy(*parts, _BUCKET).agg(F.max_by("_v", "_key").alias("_end")))
    before = Window.partitionBy(*parts).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    buckets = d.select(*parts, _BUCKET).distinct().join(ends, [*parts, _BUCKET], "left")
    carry = buckets.select(*parts, _BUCKET, F.last("_end", ignorenulls=True).over(before).alias("_carry"))
    return (d.join(carry.hint("merge"), [*parts, _BUCKET])
             .withColumn(out, F.coalesce(F.col(out), F.col("_carry")))
             .drop(_BUCKET, "_v", "_key", "_carry"))
