"""The fitted biome model and the modern workflow that produces it.

``ModernWorkflow`` holds the lazily built stages of training, scoring and
calibration. Stages that feed several later steps are materialised once in
the shared checkpoint folder (prepared rows, the split, profiles, test
scores, cutpoints), which cuts the lineage and avoids recomputing the
training flow for every consumer.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import asdict, dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.constants import (
    BIOMES, EPSILON, N2_MINIMUM, REGION, SCALE, SPLIT_SEED, SUPPORT_MINIMUM, TRAIN_FRACTION,
)
from biomecast.operators import roc
from biomecast.plans import calibration, evaluation, modern
from biomecast.plans.scoring import score_matrix
from biomecast.session import materialize

SAVED_SCHEMA = "version string, saved_at long, params string"


@dataclass
class ModelParams:
    epsilon: float = EPSILON
    scale: float = SCALE
    support_minimum: int = SUPPORT_MINIMUM
    training_fraction: float = TRAIN_FRACTION
    split_seed: int = SPLIT_SEED
    n2_minimum: float = N2_MINIMUM
    biomes: list[str] = field(default_factory=lambda: list(BIOMES))


@dataclass
class BiomeModel:
    """Profiles ``(biome, name, mean_taxa, sd_taxa)``, thresholds ``(biome, threshold1)``."""

    profiles: DataFrame
    thresholds: DataFrame
    params: ModelParams

    def save(self, path: str) -> None:
        """Add this model under ``path``, where :meth:`load` finds it once it is complete.

        Every save writes its tables to folders of its own. The row with its
        parameters comes last, so a save that stops halfway leaves the
        earlier model in force.
        """
        version = uuid.uuid4().hex
        self.profiles.write.parquet(f"{path}/profiles/{version}")
        self.thresholds.write.parquet(f"{path}/thresholds/{version}")
        row = (version, time.time_ns(), json.dumps(asdict(self.params), sort_keys=True))
        self.profiles.sparkSession.createDataFrame([row], SAVED_SCHEMA).coalesce(1) \
            .write.mode("append").json(f"{path}/saved")

    @staticmethod
    def load(spark: SparkSession, path: str) -> BiomeModel:
        """The model that was saved last under ``path``."""
        saved = spark.read.schema(SAVED_SCHEMA).json(f"{path}/saved").orderBy(F.desc("saved_at")).first()
        profiles = spark.read.schema("biome string, name string, mean_taxa double, sd_taxa double") \
                        .parquet(f"{path}/profiles/{saved['version']}")
        thresholds = spark.read.schema("biome string, threshold1 double") \
                          .parquet(f"{path}/thresholds/{saved['version']}")
        return BiomeModel(profiles, thresholds, ModelParams(**json.loads(saved["params"])))

    def as_table(self) -> DataFrame:
        """One row per profile row with its biome's threshold (null if none)."""
        return (self.profiles.join(F.broadcast(self.thresholds), "biome", "left")
                    .select("biome", "name", "mean_taxa", "sd_taxa", "threshold1"))


class ModernWorkflow:
    """Training, test scoring and calibration from raw modern tables."""

    def __init__(self, meta: DataFrame, wide_counts: DataFrame, params: ModelParams | None = None,
                 region: dict = REGION):
        self.meta = meta
        self.wide_counts = wide_counts
        self.params = params or ModelParams()
        self.region = region

    @cached_property
    def positive_counts(self) -> DataFrame:
        return modern.counts_to_long(self.wide_counts, positive_only=True)

    @cached_property
    def prepared(self) -> DataFrame:
        return materialize(modern.prepare_modern(self.meta, self.positive_counts, self.region))

    @cached_property
    def diversity(self) -> DataFrame:
        # One row per sample, read by the split's ranks, bucket sizes and
        # quotas: materialised so the sum over all prepared rows runs once.
        return materialize(modern.hill_n2(self.prepared, self.params.n2_minimum))

    @cached_property
    def split(self) -> DataFrame:
        p = self.params
        return materialize(modern.stratified_split(self.diversity, p.training_fraction, p.split_seed))

    @cached_property
    def supported(self) -> DataFrame:
        return materialize(modern.supported_taxa(self.prepared, self.split, self.params.support_minimum))

    @cached_property
    def train_pct(self) -> DataFrame:
        # Read by the profiles (twice), the box plots' ranks and the exports.
        return materialize(modern.training_percentages(self.prepared, self.split, self.supported))

    @cached_property
    def test_pct(self) -> DataFrame:
        return modern.test_percentages(self.prepared, self.split)

    @cached_property
    def profiles(self) -> DataFrame:
        return materialize(modern.biome_profiles(self.train_pct, self.supported))

    @cached_property
    def test_matrix(self) -> DataFrame:
        p = self.params
        return materialize(score_matrix(self.test_pct, self.profiles, evaluation.TEST_KEYS,
                                        p.biomes, p.epsilon, p.scale))

    @cached_property
    def pairs(self) -> DataFrame:
        return calibration.pair_scores(self.test_matrix, self.params.biomes)

    @cached_property
    def score_counts(self) -> DataFrame:
        """Positives and negatives per pair and distinct score, read three times by the curve."""
        return materialize(roc.score_counts(self.pairs, calibration.PAIR))

    @cached_property
    def curve(self) -> DataFrame:
        return materialize(roc.roc_curve_from_counts(self.score_counts, calibration.PAIR))

    @cached_property
    def cutpoints(self) -> DataFrame:
        return materialize(calibration.cutpoints_from_curve(self.curve))

    @cached_property
    def thresholds(self) -> DataFrame:
        return calibration.thresholds_from_cutpoints(self.cutpoints)

    @cached_property
    def model(self) -> BiomeModel:
        return BiomeModel(self.profiles, materialize(self.thresholds), self.params)

    @cached_property
    def best(self) -> DataFrame:
        return evaluation.best_test_biomes(self.test_matrix, self.params.biomes)

    @cached_property
    def accepted(self) -> DataFrame:
        return evaluation.accepted_predictions(self.best, self.model.thresholds).select(
            "id_sample", "id_entity", "biome", "simi_score", "threshold1")

    @cached_property
    def comparison(self) -> DataFrame:
        return evaluation.entity_comparison(self.test_matrix, self.accepted)
