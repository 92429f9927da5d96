"""Sides of joins that grow with the data are merged, not broadcast, however small they look."""

import re

import pytest
from pyspark.sql import functions as F

from biomecast.operators import roc, stats
from biomecast.operators.ranking import bucketed_lag, bucketed_row_number, bucketed_running_sum
from biomecast.plans import change, climate, fossil, modern
from biomecast.session import materialize


def joins(df, kind, key):
    """Number of joins of a ``kind`` that have ``key`` among their keys in the plan of ``df``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(rf"{kind} \[[^\]]*\b{key}#", plan))


@pytest.fixture()
def values(spark):
    return materialize(spark.createDataFrame([("a", i, i / 8.0) for i in range(9)], "g string, i long, v double"))


def test_quantiles_merge_the_ranked_values(values):
    found = stats.order_statistics(values, ["g"], "v", [0.25, 0.5], 4.0)
    assert joins(found, "SortMergeJoin", "_rank") == 2 and joins(found, "BroadcastHashJoin", "_rank") == 0
    assert tuple(found.first()) == ("a", 0.25, 0.5)


def test_buckets_are_merged(values):
    bucket = F.floor(F.col("v") * 4)
    for df in (bucketed_row_number(values, ["g"], [F.col("v")], bucket),
               bucketed_running_sum(values, ["g"], [F.col("v")], bucket, ["i"]),
               bucketed_lag(values, ["g"], "v", "i", bucket, "before")):
        assert joins(df, "SortMergeJoin", "_bucket") == 1 and joins(df, "BroadcastHashJoin", "_bucket") == 0
        assert df.count() == 9


def test_curves_are_not_broadcast_to_their_cutpoints(spark):
    scored = spark.createDataFrame([("a", "positive", 0.9), ("a", "negative", 0.1)], "g string, class string, score double")
    found = roc.optimal_cutpoints(materialize(roc.roc_curve(scored, ["g"])), ["g"])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"rightHint=\(strategy=broadcast\)", plan)
    assert tuple(found.first()) == ("a", 0.9, 1.0, 1.0)


def test_sample_ids_are_merged_with_their_counts(spark):
    prepared = materialize(spark.createDataFrame([(1, "alba", 2.0), (2, "alba", 3.0)], "id_sample long, name string, value double"))
    split = materialize(spark.createDataFrame([(1, "training"), (2, "test")], "id_sample long, role string"))
    rows = modern.rows_of_role(prepared, split, "test")
    assert joins(rows, "SortMergeJoin", "id_sample") == 1
    assert [r["id_sample"] for r in rows.collect()] == [2]


def test_metadata_ids_are_merged_with_the_count_rows(spark):
    wide = materialize(spark.createDataFrame([(1, 2.0), (5, 1.0), (5, 1.0)], "id_sample long, alba double"))
    orphans = modern.orphan_count_rows(wide, materialize(spark.createDataFrame([(1,)], "id_sample long")))
    assert joins(orphans, "SortMergeJoin", "id_sample") == 1
    assert [tuple(r) for r in orphans.collect()] == [(5, 2)]


def test_climate_of_samples_is_merged(spark):
    rows = materialize(spark.createDataFrame([(i, "alba", 100.0) for i in range(4)], "id_sample long, name string, p double"))
    known = materialize(spark.createDataFrame([(i, "test" if i == 3 else "training", 1.0) for i in range(4)], "id_sample long, role string, mi double"))
    error = climate.ClimateModel(rows, known, ("mi",)).test_error()
    assert joins(error, "SortMergeJoin", "id_sample") == 2 and joins(error, "BroadcastHashJoin", "id_sample") == 0


@pytest.fixture()
def kept(spark):
    return materialize(spark.createDataFrame([(i, i % 2, 5.0, 10.0, 50.0) for i in range(40)],
                                             "id_sample long, id_entity long, age double, longitude double, latitude double"))


def test_fossil_samples_are_merged_with_their_counts(spark, kept):
    counts = materialize(spark.createDataFrame([(i, t, 2.0) for i in range(60) for t in "ab"], "id_sample long, taxon string, count double"))
    found = fossil.fossil_percentages(kept, counts)
    assert joins(found, "SortMergeJoin", "id_sample") == 2 and joins(found, "BroadcastHashJoin", "id_sample") == 0
    assert {(r["id_sample"], r["percent"]) for r in found.collect()} == {(i, 50.0) for i in range(40)}


def test_more_fossil_samples_get_more_tasks(spark, kept, monkeypatch):
    monkeypatch.setattr(fossil, "SAMPLES_PER_TASK", 2)
    counts = materialize(spark.createDataFrame([(i, "a", 2.0) for i in range(60)], "id_sample long, taxon string, count double"))
    found = fossil.fossil_percentages(kept, counts)
    assert found.rdd.getNumPartitions() == 20 and found.count() == 40


def test_positions_of_cores_are_merged(spark):
    entities = materialize(spark.createDataFrame([(1, 10.0, 50.0)], "id_entity long, longitude double, latitude double"))
    samples = materialize(spark.createDataFrame([(7, 1, 3.0, "120")], "id_sample long, id_entity long, depth_cm double, age string"))
    parsed, _ = fossil.parse_samples(samples, entities)
    maps = fossil.dominant_biomes(parsed.selectExpr("*", "'TUND' predicted_biome", "0.5D simi_score"))
    assert joins(parsed, "SortMergeJoin", "id_entity") == 1 and joins(maps, "BroadcastHashJoin", "id_entity") == 0
    assert [(r["id_entity"], r["longitude"], r["predicted_biome"]) for r in maps.collect()] == [(1, 10.0, "TUND")]


def test_compositions_are_summed_from_stored_rows(spark):
    rows = [(1, 1, 600.0, "a", 100.0), (2, 1, 100.0, "b", 100.0), (3, 1, 100.0, "a", 150.0), (3, 1, 100.0, "b", -50.0)]
    found = change.composition_changes(spark.createDataFrame(rows, "id_sample long, id_entity long, age double, name string, percent double"))
    assert "Window" not in found._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in found.collect()] == [(1, 0.0, 2.0)]
