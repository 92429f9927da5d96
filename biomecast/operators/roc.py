"""ROC curves, areas and Youden-optimal cutpoints for many grouped problems at once.

Input rows carry a group key, a ``class`` ('positive' or 'negative') and a
``score``. Everything is computed from counts per distinct score: the rows
are first reduced by a partial aggregation, running totals are taken with a
bucketed prefix sum (so one huge group is not ranked in a single task), and
the area needs no ordering at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.operators.ranking import bucketed_row_number, bucketed_running_sum, rows_at_group_max

# Scores lie in [0, 1]; this many buckets per unit split a group's running sum.
SCORE_BUCKETS = 1 << 16


def score_counts(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Positives and negatives at each distinct score of each group."""
    pos = F.sum(F.when(F.col("class") == "positive", 1).otherwise(0)).cast("long")
    neg = F.sum(F.when(F.col("class") == "negative", 1).otherwise(0)).cast("long")
    return scored.groupBy(*keys, "score").agg(pos.alias("pos"), neg.alias("neg"))


def roc_curve(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sensitivity and specificity at every distinct score used as a cutpoint.

    A score ``>=`` the cutpoint counts as positive. Columns: keys, cutpoint,
    tp, fp, P, N, pos, neg, sensitivity, specificity, youden.
    """
    return roc_curve_from_counts(score_counts(scored, keys), keys)


def roc_curve_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """:func:`roc_curve` from the output of :func:`score_counts`.

    The counts are read three times (totals, bucket offsets, running sums);
    materialise them first when they are expensive to recompute.
    """
    keys = list(keys)
    totals = counts.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    bucket = -F.floor(F.col("score") * SCORE_BUCKETS)
    running = bucketed_running_sum(counts, keys, [F.col("score").desc()], bucket, ["pos", "neg"])
    return (running.join(totals, keys)
                   .select(*keys, F.col("score").alias("cutpoint"),
                           F.col("cum_pos").cast("long").alias("tp"),
                           F.col("cum_neg").cast("long").alias("fp"),
                           "P", "N", "pos", "neg")
                   .withColumn("sensitivity", F.col("tp") / F.col("P"))
                   .withColumn("specificity", (F.col("N") - F.col("fp")) / F.col("N"))
                   .withColumn("youden", F.col("sensitivity") + F.col("specificity")))


def roc_auc(curve: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Trapezoid area under each curve from (0, 0); tied scores count one half.

    Summed per distinct score: ``neg(c) * (tp(c) - pos(c) / 2) / (P N)``.
    """
    area = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2.0))
    return (curve.groupBy(*keys)
                 .agg(area.alias("_a"), F.first("P").alias("P"), F.first("N").alias("N"))
                 .select(*keys, (F.col("_a") / (F.col("P") * F.col("N"))).alias("auc")))


def optimal_cutpoints(curve: DataFrame, keys: Sequence[str], ties: str = "median") -> DataFrame:
    """Cutpoint maximising sensitivity + specificity, with both rates at it.

    Optima are compared exactly as the integer ``tp * N - fp * P``. Tied
    optima resolve to their median (``ties='median'``), or the lowest or
    highest (``'min'``, ``'max'``). The rates are recomputed at the chosen
    cutpoint, which need not be an optimum itself.
    """
    keys = list(keys)
    scored = curve.withColumn("_crit", F.col("tp") * F.col("N") - F.col("fp") * F.col("P"))
    optima = rows_at_group_max(scored, keys, "_crit").select(*keys, "cutpoint")
    if ties == "min":
        chosen = optima.groupBy(*keys).agg(F.min("cutpoint").alias("_c"))
    elif ties == "max":
        chosen = optima.groupBy(*keys).agg(F.max("cutpoint").alias("_c"))
    elif ties == "median":
        sizes = optima.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
        ranked = bucketed_row_number(optima, keys, [F.col("cutpoint")],
                                     F.floor(F.col("cutpoint") * SCORE_BUCKETS), name="_r")
        middle = ((F.col("_r") == F.floor((F.col("_m") + 1) / 2))
                  | (F.col("_r") == F.ceil((F.col("_m") + 1) / 2)))
        chosen = (ranked.join(sizes, keys).where(middle)
                        .groupBy(*keys).agg(F.avg("cutpoint").alias("_c")))
    else:
        raise ValueError(f"unknown ties rule {ties!r}")
    # Rates at the chosen value: the curve row with the smallest cutpoint >= it.
    # ``chosen`` has one row per curve; the curves themselves would be broadcast if Spark took them for smaller.
    at = (curve.join(F.broadcast(chosen), keys).where(F.col("cutpoint") >= F.col("_c"))
               .groupBy(*keys, "_c")
               .agg(F.min_by(F.struct("sensitivity", "specificity"), F.col("cutpoint")).alias("_r")))
    return at.select(*keys, F.col("_c").alias("cutpoint"),
                     F.col("_r.sensitivity").alias("sensitivity"),
                     F.col("_r.specificity").alias("specificity"))
