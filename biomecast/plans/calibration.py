"""No-analogue thresholds from ROC cutpoints of ordered biome pairs.

For the ordered pair (A, B) only samples observed as A take part: their A
scores are the positives and their B scores the negatives. The threshold of
A is its lowest Youden-optimal cutpoint over all B.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.constants import BIOMES
from biomecast.operators import roc
from biomecast.operators.ranking import rows_at_group_min
from biomecast.plans.scoring import score_map

PAIR = ["biome", "paired_biome"]


def pair_scores(matrix: DataFrame, biomes: Sequence[str] = BIOMES, by: Sequence[str] = ()) -> DataFrame:
    """Positive and negative scores of every ordered pair of observed biomes.

    ``matrix`` is a test score matrix with ``id_sample`` and the observed
    label ``pnv``. Pairs are ordered (A, B) of distinct codes that are the
    observed label of at least one scored sample. ``by`` names columns that
    keep several models apart.
    """
    coded = matrix.where(F.col("pnv").isin(*biomes))
    # At most one row per model and biome code, so broadcasting it is bounded.
    observed = coded.select(*by, F.col("pnv").alias("paired_biome")).distinct()
    lookup = score_map(biomes)
    per_pair = (coded.select(*by, "id_sample", F.col("pnv").alias("biome"), lookup.alias("_m"),
                             F.explode(F.array(*[F.lit(b) for b in biomes])).alias("paired_biome"))
                     .where(F.col("biome") != F.col("paired_biome"))
                     .join(F.broadcast(observed), [*by, "paired_biome"], "left_semi")
                     .withColumn("_pos", F.element_at("_m", F.col("biome")))
                     .withColumn("_neg", F.element_at("_m", F.col("paired_biome")))
                     .where(F.col("_pos").isNotNull() & F.col("_neg").isNotNull()))
    two = F.array(F.struct(F.lit("positive").alias("class"), F.col("_pos").alias("score")),
                  F.struct(F.lit("negative").alias("class"), F.col("_neg").alias("score")))
    return per_pair.select(*by, "biome", "paired_biome", "id_sample", F.inline(two))


def cutpoints_from_curve(curve: DataFrame, ties: str = "median") -> DataFrame:
    """Per pair: optimal cutpoint, sensitivity and specificity there, and the AUC."""
    return (roc.optimal_cutpoints(curve, PAIR, ties)
               .join(roc.roc_auc(curve, PAIR), PAIR))


def cutpoint_table(pairs: DataFrame, ties: str = "median") -> DataFrame:
    return cutpoints_from_curve(roc.roc_curve(pairs, PAIR), ties)


def thresholds_from_cutpoints(cutpoints: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lowest cutpoint of each biome over its paired biomes."""
    return cutpoints.groupBy(*by, "biome").agg(F.min("cutpoint").alias("threshold1"))


def deciding_pairs(cutpoints: DataFrame) -> DataFrame:
    """The pairs whose cutpoint sets their biome's threshold (ties all kept)."""
    return rows_at_group_min(cutpoints.select("biome", "paired_biome", F.col("cutpoint").alias("threshold1")),
                             ["biome"], "threshold1")
