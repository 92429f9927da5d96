"""Fossil samples: ingestion, percentages, classification and time summaries.

Counts are shuffled once by ``id_sample``: the deduplicating aggregate, the
join with the (filtered) samples and the per-sample percentage window all
run on that partitioning. Profiles and thresholds are bounded by the taxon
vocabulary and the biome list, so they are broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biomecast.constants import (
    BIOMES, FOREST_BIOMES, MAX_AGE, NO_ANALOGUE, REGION,
)
from biomecast.functions.columns import decimal_number, strictly_inside
from biomecast.operators.binning import overlapping_bins, time_slices
from biomecast.operators.ranking import bucketed_lag
from biomecast.plans.model import BiomeModel
from biomecast.plans.scoring import best_biomes, score_matrix
from biomecast.session import materialize

SAMPLE_KEYS = ("id_sample", "id_entity", "age", "latitude", "longitude")
PREDICTION_COLUMNS = ["id_sample", "predicted_biome", "simi_score", "threshold1",
                      "id_entity", "age", "latitude", "longitude"]


def parse_samples(samples: DataFrame, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Samples with a numeric age and their entity's position; and the quarantine.

    Returns ``(parsed, quarantined)``: ages that are not decimal numbers (or
    null) go to the quarantine with their raw text.
    """
    with_age = samples.withColumn("_age", decimal_number(F.col("age")))
    positions = entities.select("id_entity", "latitude", "longitude")
    parsed = (with_age.where(F.col("_age").isNotNull()).hint("merge")
                      .join(positions, "id_entity", "left")
                      .select("id_sample", "id_entity", "depth_cm", F.col("_age").alias("age"),
                              "latitude", "longitude"))
    quarantined = (with_age.where(F.col("_age").isNull())
                           .select("id_sample", "id_entity", "depth_cm", F.col("age").alias("raw_age")))
    return parsed, quarantined


def samples_with_ages(ages: DataFrame, entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Samples with ready numeric ages, split like :func:`parse_samples`.

    ``ages`` holds ``(id_sample, id_entity, depth, age)`` with ``age`` a
    double, such as table ages filled from an age model. Samples without an
    age go to the quarantine (``raw_age`` null).
    """
    positions = entities.select("id_entity", "latitude", "longitude")
    parsed = (ages.where(F.col("age").isNotNull()).hint("merge")
                  .join(positions, "id_entity", "left")
                  .select("id_sample", "id_entity", F.col("depth").alias("depth_cm"), "age",
                          "latitude", "longitude"))
    quarantined = (ages.where(F.col("age").isNull())
                       .select("id_sample", "id_entity", F.col("depth").alias("depth_cm"),
                               F.lit(None).cast("string").alias("raw_age")))
    return parsed, quarantined

# Counts of about this many samples are joined, summed and turned into percentages by one task.
SAMPLES_PER_TASK = 30_000


def summed_counts(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Non-null counts per (sample, taxon) of the ``kept`` samples: exact repeats once, then summed.

    The distinct ``(sample, taxon, count)`` rows are combined map-side before
    their shuffle, so even a group of copies holding a large share of all
    rows leaves each input task as one row. The deduplicated rows are then
    shuffled once by ``id_sample``, which serves the joins with the samples
    and the per-sample total that follow. The samples grow with the data but
    look small in their file, so they are merged and never broadcast. Many
    samples get more tasks than usual, so that a task's memory does not grow.
    """
    distinct = counts.where(F.col("count").isNotNull()).select("id_sample", "taxon", "count").distinct()
    tasks = kept.count() // SAMPLES_PER_TASK
    many = tasks > int(kept.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = distinct.repartition(tasks, "id_sample") if many else distinct.repartition("id_sample")
    known = dealt.hint("merge").join(kept.select("id_sample"), "id_sample", "left_semi")
    return known.groupBy("id_sample", "taxon").agg(F.sum("count").alias("count"))


def samples_in_window(parsed: DataFrame, region: dict = REGION, max_age: float = MAX_AGE) -> DataFrame:
    """The samples of the region and age window."""
    return parsed.where(strictly_inside(F.col("longitude"), F.col("latitude"), region)
                        & (F.col("age") <= max_age)).select(*SAMPLE_KEYS)


def fossil_percentages(kept: DataFrame, counts: DataFrame) -> DataFrame:
    """Percent of each taxon per sample of ``kept`` (see :func:`samples_in_window`), zeros kept.

    The denominator is the sample's total over all taxa; samples whose
    counts sum to 0 give no rows.
    """
    rows = summed_counts(counts, kept).hint("merge").join(kept, "id_sample")
    total = F.sum("count").over(Window.partitionBy("id_sample"))
    return (rows.withColumn("_total", total).where(F.col("_total") > 0)
                .select(*SAMPLE_KEYS, F.col("taxon").alias("name"),
                        (F.lit(100.0) * F.col("count") / F.col("_total")).alias("percent")))


def classify(matrix: DataFrame, thresholds: DataFrame, keys: Sequence[str] = SAMPLE_KEYS,
             biomes: Sequence[str] = BIOMES) -> DataFrame:
    """Best biome(s) per sample, or NONA when not strictly above the threshold.

    A best biome without a threshold gives no row. NONA rows keep the best
    score and the best biome's threshold.
    """
    best = best_biomes(matrix, keys, biomes)
    return (best.join(F.broadcast(thresholds), "biome")
                .withColumn("predicted_biome",
                            F.when(F.col("simi_score") > F.col("threshold1"), F.col("biome"))
                             .otherwise(F.lit(NO_ANALOGUE)))
                .select(*PREDICTION_COLUMNS))


class FossilWorkflow:
    """Fossil tables classified against a fitted model."""

    def __init__(self, samples: DataFrame, entities: DataFrame, counts: DataFrame,
                 model: BiomeModel | Callable[[], BiomeModel], region: dict = REGION,
                 max_age: float = MAX_AGE, ages: DataFrame | None = None):
        """``ages`` (see :func:`samples_with_ages`) replaces the sample table's age text."""
        self.samples, self.entities, self.counts = samples, entities, counts
        self._model, self.region, self.max_age = model, region, max_age
        self.ages = ages

    @cached_property
    def model(self) -> BiomeModel:
        """The fitted model; a callable is only invoked when scores are needed."""
        return self._model if isinstance(self._model, BiomeModel) else self._model()

    @cached_property
    def parsed_and_quarantine(self) -> tuple[DataFrame, DataFrame]:
        if self.ages is not None:
            return samples_with_ages(self.ages, self.entities)
        return parse_samples(self.samples, self.entities)

    @property
    def parsed(self) -> DataFrame:
        return self.parsed_and_quarantine[0]

    @property
    def quarantined(self) -> DataFrame:
        return self.parsed_and_quarantine[1]

    @cached_property
    def percentages(self) -> DataFrame:
        # Stored, so that their size is known when the joins with the counts are planned.
        kept = materialize(samples_in_window(self.parsed, self.region, self.max_age))
        return fossil_percentages(kept, self.counts)

    @cached_property
    def matrix(self) -> DataFrame:
        p = self.model.params
        return materialize(score_matrix(self.percentages, self.model.profiles, SAMPLE_KEYS,
                                        p.biomes, p.epsilon, p.scale))

    @cached_property
    def predictions(self) -> DataFrame:
        return materialize(classify(self.matrix, self.model.thresholds, SAMPLE_KEYS,
                                    self.model.params.biomes))


def binned(predictions: DataFrame) -> DataFrame:
    return overlapping_bins(predictions.select("id_sample", "predicted_biome", "id_entity", "age"))


def sliced(predictions: DataFrame) -> DataFrame:
    return time_slices(predictions.select("id_sample", "predicted_biome", "id_entity", "age"))


# Sample ids are split into blocks of this many consecutive ids when ordering
# an entity's samples, so one very large core is not ordered by one task.
ID_BLOCK_BITS = 10


def age_gaps(predictions: DataFrame) -> DataFrame:
    """Age minus the previous sample's age within the entity, in sample-id order."""
    rows = predictions.select("id_entity", "id_sample", "age").distinct()
    lagged = bucketed_lag(rows, ["id_entity"], "id_sample", "age",
                          F.shiftright(F.col("id_sample"), ID_BLOCK_BITS), "_prev")
    return lagged.select("id_entity", "id_sample", "age", (F.col("age") - F.col("_prev")).alias("gap"))


def mean_resolution(gaps: DataFrame) -> DataFrame:
    """Entity mean gaps averaged with the entity's sample count as weight."""
    per_entity = gaps.groupBy("id_entity").agg(F.avg("gap").alias("_g"),
                                               F.count(F.lit(1)).alias("_n"))
    valid = per_entity.where(F.col("_g").isNotNull())
    return valid.agg((F.sum(F.col("_g") * F.col("_n")) / F.sum("_n")).alias("resolution"))


def _entity_flags(bins: DataFrame) -> DataFrame:
    """One row per (bin, entity) with whether any of its rows is NONA or forest."""
    is_nona = (F.col("predicted_biome") == NO_ANALOGUE).cast("int")
    is_forest = F.col("predicted_biome").isin(*FOREST_BIOMES).cast("int")
    return bins.groupBy("bincentre", "id_entity").agg(F.max(is_nona).alias("nona"),
                                                      F.max(is_forest).alias("forest"))


def biome_trends(bins: DataFrame) -> DataFrame:
    """Percent of entities with a NONA sample and with a forest sample per bin."""
    per_bin = _entity_flags(bins).groupBy("bincentre").agg(
        F.count(F.lit(1)).alias("num_entities"), F.sum("nona").alias("n_nona"),
        F.sum("forest").alias("n_forest"))
    measures = F.array(
        F.struct(F.lit("NONA").alias("measure"), F.col("n_nona").alias("num_matching")),
        F.struct(F.lit("FOREST").alias("measure"), F.col("n_forest").alias("num_matching")))
    return (per_bin.select("bincentre", "num_entities", F.inline(measures))
                   .select("measure", "bincentre", "num_entities",
                           F.col("num_matching").cast("long").alias("num_matching"),
                           (F.lit(100.0) * F.col("num_matching") / F.col("num_entities")).alias("percent")))


def forest_share_without_nona(bins: DataFrame) -> DataFrame:
    """Forest share per bin after removing entities with a NONA row in the bin."""
    flags = _entity_flags(bins).where(F.col("nona") == 0)
    return (flags.groupBy("bincentre")
                 .agg(F.count(F.lit(1)).alias("num_entities"),
                      F.sum("forest").cast("long").alias("num_matching"))
                 .withColumn("percent", F.lit(100.0) * F.col("num_matching") / F.col("num_entities")))


def biome_share_by_bin(bins: DataFrame) -> DataFrame:
    """Percent of a bin's entities with at least one row of each predicted biome."""
    per_biome = (bins.select("bincentre", "predicted_biome", "id_entity").distinct()
                     .groupBy("bincentre", "predicted_biome").agg(F.count(F.lit(1)).alias("num_matching")))
    per_bin = (bins.select("bincentre", "id_entity").distinct()
                   .groupBy("bincentre").agg(F.count(F.lit(1)).alias("num_entities")))
    return (per_biome.join(per_bin, "bincentre")
                     .select("bincentre", "predicted_biome", "num_entities", "num_matching",
                             (F.lit(100.0) * F.col("num_matching") / F.col("num_entities")).alias("percent")))


def dominant_biomes(predictions: DataFrame) -> DataFrame:
    """Dominant biome per (slice, entity): most rows, then score sum, then first sample.

    Scores have nine decimals and are summed as decimals, so equal sums tie
    whatever order their rows come in.
    """
    rows = time_slices(predictions.select("id_sample", "predicted_biome", "id_entity", "age",
                                          "simi_score"))
    agg = (rows.groupBy("centre", "id_entity", "predicted_biome")
                    .agg(F.count(F.lit(1)).alias("n_samples"), F.sum(F.col("simi_score").cast("decimal(20,9)")).alias("score_sum"),
                         F.min("id_sample").alias("_first")))
    # Largest struct wins: most rows, then largest score sum, then smallest first id.
    pick = F.max(F.struct("n_samples", "score_sum", (-F.col("_first")).alias("_neg_first"),
                          "predicted_biome"))
    positions = predictions.select("id_entity", "latitude", "longitude").distinct()
    return (agg.groupBy("centre", "id_entity").agg(pick.alias("_w")).hint("merge")
               .join(positions, "id_entity", "left")
               .select("centre", "id_entity", "latitude", "longitude",
                       F.col("_w.predicted_biome").alias("predicted_biome"),
                       F.col("_w.n_samples").alias("n_samples"),
                       F.col("_w.score_sum").cast("double").alias("score_sum")))


def biome_transitions(maps: DataFrame) -> DataFrame:
    """Changes of an entity's dominant biome between consecutive slices with data.

    Slices are taken from oldest to youngest; a row marks each slice whose
    dominant biome differs from that of the entity's previous (older) slice.
    An entity has at most one row per slice, so its window is small.
    """
    w = Window.partitionBy("id_entity").orderBy(F.desc("centre"))
    return (maps.withColumn("from_centre", F.lag("centre").over(w))
                .withColumn("from_biome", F.lag("predicted_biome").over(w))
                .where(F.col("from_biome").isNotNull() & (F.col("from_biome") != F.col("predicted_biome")))
                .select("id_entity", "latitude", "longitude", "from_centre",
                        F.col("centre").alias("to_centre"), "from_biome",
                        F.col("predicted_biome").alias("to_biome")))


def slice_label(centre: str = "centre", half_width: float = 150.0):
    """Map title of a time slice, such as ``6000±150yr``."""
    return F.format_string(f"%d±%dyr", F.col(centre).cast("long"), F.lit(int(half_width)))


def count_conflicts(counts: DataFrame) -> DataFrame:
    """(sample, taxon) pairs with two or more different non-null counts."""
    return (counts.where(F.col("count").isNotNull())
                  .groupBy("id_sample", "taxon")
                  .agg(F.count_distinct("count").alias("n_counts"), F.min("count").alias("min_count"),
                       F.max("count").alias("max_count"), F.sum_distinct("count").alias("sum_count"))
                  .where(F.col("n_counts") >= 2))
