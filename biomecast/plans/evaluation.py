"""Accepted predictions, entity votes, confusion matrix and accuracy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.constants import BIOMES
from biomecast.operators.ranking import modal_value
from biomecast.plans.scoring import best_biomes

TEST_KEYS = ("id_sample", "id_entity", "pnv")


def best_test_biomes(matrix: DataFrame, biomes: Sequence[str] = BIOMES) -> DataFrame:
    """Most similar biome(s) of each test sample before any threshold."""
    return best_biomes(matrix, TEST_KEYS, biomes)


def accepted_predictions(best: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Best biomes whose score is strictly above the biome's threshold.

    ``thresholds`` has one row per biome code (and model, told apart by the
    columns ``by``), so it is broadcast.
    """
    return (best.join(F.broadcast(thresholds), [*by, "biome"])
                .where(F.col("simi_score") > F.col("threshold1")))


def entity_comparison(matrix: DataFrame, accepted: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Modal observed and modal predicted biome of each test entity.

    Votes count distinct samples; ties go to the byte-order-first value.
    Entities without an accepted sample are left out.
    """
    keys = [*by, "id_entity"]
    observed = modal_value(matrix, keys, "pnv", "id_sample", "observed_biome")
    predicted = modal_value(accepted, keys, "biome", "id_sample", "predicted_biome")
    return predicted.join(observed, keys).select(*keys, "predicted_biome", "observed_biome")


def level_grid(spark: SparkSession, levels: Sequence[str] = BIOMES) -> DataFrame:
    """Every (observed, predicted) pair of levels with their 1-based ranks."""
    rows = [(o, p, i + 1, j + 1) for i, o in enumerate(levels) for j, p in enumerate(levels)]
    return spark.createDataFrame(
        rows, "observed_biome string, predicted_biome string, observed_rank int, predicted_rank int")


def confusion_matrix(comparison: DataFrame, levels: Sequence[str] = BIOMES) -> DataFrame:
    """Entities by observed and predicted level, zero cells included."""
    counts = comparison.groupBy("observed_biome", "predicted_biome").agg(F.count(F.lit(1)).alias("n"))
    return (level_grid(comparison.sparkSession, levels)
            .join(counts, ["observed_biome", "predicted_biome"], "left")
            .select("observed_biome", "predicted_biome", "observed_rank", "predicted_rank",
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def confusion_percent(matrix: DataFrame) -> DataFrame:
    """Each cell as a whole-number percentage of its observed row (halves to even)."""
    totals = matrix.groupBy("observed_biome").agg(F.sum("n").alias("_t"))
    pct = F.bround(F.try_divide(F.col("n") * 100.0, F.col("_t").cast("double")), 0)
    return (matrix.join(totals, "observed_biome")
                  .select("observed_biome", "predicted_biome", pct.alias("percent")))


def accuracy_metrics(comparison: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Accuracy and balanced accuracy (mean recall over observed classes), x 100."""
    hit = (F.col("predicted_biome") == F.col("observed_biome")).cast("long")
    per_class = comparison.groupBy(*by, "observed_biome").agg(F.count(F.lit(1)).alias("n"),
                                                               F.sum(hit).alias("hits"))
    return per_class.groupBy(*by).agg(
        (F.lit(100.0) * F.sum("hits") / F.sum("n")).alias("accuracy"),
        F.avg(F.lit(100.0) * F.col("hits") / F.col("n")).alias("balanced_accuracy"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n_entities"))
