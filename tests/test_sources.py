"""Readers, writers and header cleaning round-trip exactly."""

import pytest
from pyspark.sql import functions as F

from biomecast.functions.headers import unique_names
from biomecast.plans.model import BiomeModel, ModelParams
from biomecast.sources.tables import SchemaMismatch, Tables


def test_unique_snake_case_headers():
    assert unique_names(["ID Sample", "idSample", "Latitude (°)", "Abies", "abies", "abies", "2nd"]) == \
        ["id_sample", "id_sample_2", "latitude", "abies", "abies_2", "abies_3", "x2nd"]


def test_model_save_load_exact(spark, out_dir):
    profiles = spark.createDataFrame([("TUND", "a", 1.0 / 3.0, None), ("TUND", "b", 0.0, 0.0)],
                                     "biome string, name string, mean_taxa double, sd_taxa double")
    thresholds = spark.createDataFrame([("TUND", 0.912345678)], "biome string, threshold1 double")
    BiomeModel(profiles, thresholds, ModelParams()).save(f"{out_dir}/m")
    loaded = BiomeModel.load(spark, f"{out_dir}/m")
    assert loaded.params == ModelParams()
    assert sorted(map(tuple, loaded.as_table().collect())) == \
        [("TUND", "a", 1.0 / 3.0, None, 0.912345678), ("TUND", "b", 0.0, 0.0, 0.912345678)]


def test_a_save_that_fails_halfway_leaves_the_earlier_model(spark, out_dir):
    def model(mean, threshold):
        profiles = spark.createDataFrame([("TUND", "a", mean, 1.0)],
                                         "biome string, name string, mean_taxa double, sd_taxa double")
        return BiomeModel(profiles, spark.range(1).select(F.lit("TUND").alias("biome"), threshold.alias("threshold1")),
                          ModelParams())

    model(1.0, F.lit(0.5)).save(f"{out_dir}/m")
    with pytest.raises(Exception, match="stopped"):
        model(2.0, F.raise_error(F.lit("stopped")).cast("double")).save(f"{out_dir}/m")
    assert [tuple(r) for r in BiomeModel.load(spark, f"{out_dir}/m").as_table().collect()] == [("TUND", "a", 1.0, 1.0, 0.5)]
    model(3.0, F.lit(0.6)).save(f"{out_dir}/m")
    assert BiomeModel.load(spark, f"{out_dir}/m").as_table().first()["mean_taxa"] == 3.0


def test_modern_counts_need_every_declared_column(spark, out_dir):
    spark.createDataFrame([(1, 2.0)], "id_sample long, abies double").write.parquet(f"{out_dir}/modern_counts.parquet")
    with pytest.raises(SchemaMismatch, match="2 columns, declared 171"):
        Tables(spark, out_dir).modern_counts
