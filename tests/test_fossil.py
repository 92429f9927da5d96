"""Worked cases of fossil ingestion, binning and time summaries."""

import pytest
from pyspark.sql import functions as F

from biomecast.functions.columns import decimal_number
from biomecast.operators.binning import overlapping_bins, time_slices
from biomecast.plans import fossil


def test_decimal_number(spark):
    texts = [" 1234 ", "-45", "10,250", "modern", "c. 900", "", None, "1e3", "+7.5", "n/a", "?"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r["v"] for r in df.select(decimal_number(F.col("t")).alias("v")).collect()]
    assert got == [1234.0, -45.0, None, None, None, None, None, 1000.0, 7.5, None, None]


def test_overlapping_bins_examples(spark):
    ages = [-101.0, -100.0, 0.0, 100.0, 11999.0, 12000.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id long, age double")
    got = {}
    for r in overlapping_bins(df).collect():
        got.setdefault(r["age"], []).append(r["bincentre"])
    assert {a: sorted(v) for a, v in got.items()} == {
        -100.0: [0.0], 0.0: [0.0, 100.0], 100.0: [100.0, 200.0],
        11999.0: [11900.0, 12000.0], 12000.0: [12000.0]}


def test_bins_match_brute_force(spark):
    import random
    rnd = random.Random(7)
    ages = [rnd.uniform(-300, 12300) for _ in range(500)] + [x * 50.0 for x in range(-4, 245)]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id long, age double")
    got = sorted((r["id"], r["bincentre"]) for r in overlapping_bins(df).collect())
    want = sorted((i, float(c)) for i, a in enumerate(ages) for c in range(0, 12001, 100) if c - 100 <= a < c + 100)
    assert got == want


def test_time_slices_examples(spark):
    ages = [-150.0, 150.0, 151.0, 850.0, 12150.0, 12151.0]
    df = spark.createDataFrame([(i, a) for i, a in enumerate(ages)], "id long, age double")
    got = {r["age"]: r["centre"] for r in time_slices(df).collect()}
    assert got == {-150.0: 0.0, 150.0: 0.0, 850.0: 1000.0, 12150.0: 12000.0}


def test_mean_resolution_weights_by_samples(spark):
    rows = [(1, 1, 0.0), (1, 2, 100.0), (1, 3, 300.0), (2, 4, 0.0), (2, 5, 50.0), (3, 6, 7.0)]
    preds = spark.createDataFrame(rows, "id_entity long, id_sample long, age double")
    assert fossil.mean_resolution(fossil.age_gaps(preds)).collect()[0]["resolution"] == pytest.approx(110.0)


def test_gaps_follow_sample_id_order(spark):
    preds = spark.createDataFrame([(1, 10, 500.0), (1, 11, 100.0)], "id_entity long, id_sample long, age double")
    gaps = {r["id_sample"]: r["gap"] for r in fossil.age_gaps(preds).collect()}
    assert gaps == {10: None, 11: -400.0}


def test_forest_share_without_nona_example(spark):
    bins = spark.createDataFrame(
        [(1, "CMXF", 1, 0.0), (2, "NONA", 1, 0.0), (3, "WTMF", 2, 0.0), (4, "NONA", 3, 0.0)],
        "id_sample long, predicted_biome string, id_entity long, bincentre double")
    row = fossil.forest_share_without_nona(bins).collect()[0]
    assert (row["num_entities"], row["num_matching"], row["percent"]) == (1, 0, 0.0)
    trends = {r["measure"]: r for r in fossil.biome_trends(bins).collect()}
    assert trends["NONA"]["num_matching"] == 2 and trends["FOREST"]["num_matching"] == 1
    assert trends["NONA"]["num_entities"] == 3


def test_percentages_keep_zeros_and_drop_zero_totals(spark):
    parsed = spark.createDataFrame(
        [(1, 1, 1.0, 100.0, 50.0, 10.0), (2, 1, 2.0, 200.0, 50.0, 10.0), (3, 1, 3.0, 12001.0, 50.0, 10.0)],
        "id_sample long, id_entity long, depth_cm double, age double, latitude double, longitude double")
    counts = spark.createDataFrame(
        [(1, "a", 3.0), (1, "a", 3.0), (1, "a", 1.0), (1, "b", 0.0), (1, "c", None), (2, "a", 0.0), (3, "a", 5.0)],
        "id_sample long, taxon string, count double")
    got = {(r["id_sample"], r["name"]): r["percent"] for r in fossil.fossil_percentages(fossil.samples_in_window(parsed), counts).collect()}
    assert got == {(1, "a"): 100.0, (1, "b"): 0.0}


def test_dominant_biome_ties(spark):
    preds = spark.createDataFrame(
        [(5, "TUND", 0.9, 1, 0.0, 50.0, 10.0), (6, "DESE", 0.9, 1, 10.0, 50.0, 10.0),
         (7, "STEP", 0.5, 2, 0.0, 40.0, 5.0), (8, "STEP", 0.5, 2, 1.0, 40.0, 5.0), (9, "NONA", 0.95, 2, 2.0, 40.0, 5.0)],
        "id_sample long, predicted_biome string, simi_score double, id_entity long, age double, "
        "latitude double, longitude double")
    got = {r["id_entity"]: (r["predicted_biome"], r["n_samples"]) for r in fossil.dominant_biomes(preds).collect()}
    assert got == {1: ("TUND", 1), 2: ("STEP", 2)}


def test_slice_label(spark):
    df = spark.createDataFrame([(6000.0,)], "centre double")
    assert df.select(fossil.slice_label().alias("t")).first()["t"] == "6000±150yr"


def test_gaps_across_id_blocks_match_plain_lag(spark):
    import random
    rnd = random.Random(11)
    rows = [(e, sid, float(rnd.randint(0, 12000))) for e in (1, 2)
            for sid in rnd.sample(range(0, 50000), 700)]
    preds = spark.createDataFrame(rows, "id_entity long, id_sample long, age double")
    got = {r["id_sample"]: r["gap"] for r in fossil.age_gaps(preds).collect()}
    want = {}
    for e in (1, 2):
        ordered = sorted((sid, age) for ent, sid, age in rows if ent == e)
        for i, (sid, age) in enumerate(ordered):
            want[sid] = None if i == 0 else age - ordered[i - 1][1]
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_model_age_biomes_extend_the_table_age_reconstruction(spark, data_dir, folder):
    from biomecast import entrypoints as ep

    base = f"{data_dir}/{folder}"
    got = ep.fossil_model_age_biomes(spark, base)
    want = ep.reconstruct_fossil_biomes(spark, base)
    from_table = got.where(F.col("age_source") == "table").drop("age_source")
    assert from_table.exceptAll(want).count() == 0 and want.exceptAll(from_table).count() == 0
    ages = ep.fossil_age_model_ages(spark, base)
    from_model = (got.where(F.col("age_source") == "model")
                     .join(ages.select("id_sample", "table_age", "model_age"), "id_sample"))
    assert from_model.where(F.col("table_age").isNotNull()
                            | (F.col("age") != F.col("model_age")) | (F.col("age") > 12000)).count() == 0
