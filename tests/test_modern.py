"""Worked cases of the modern training, scoring and calibration steps."""

import math
import re

import pytest
from pyspark.sql import functions as F

from biomecast.operators import roc
from biomecast.plans import calibration, evaluation, modern
from biomecast.plans.scoring import best_biomes, score_matrix, scores_long
from biomecast.session import materialize


def test_hill_n2_examples(spark):
    rows = [(1, 10.0), (1, 10.0), (2, 30.0), (2, 10.0), (3, 5.0), (3, 5.0), (3, 5.0), (3, 5.0)]
    df = spark.createDataFrame(
        [(i, 100 + i, "STEP", f"t{k}", v) for k, (i, v) in enumerate(rows)],
        "id_sample long, id_entity long, pnv string, name string, value double")
    got = {r["id_sample"]: (r["n2"], r["keep"]) for r in modern.hill_n2(df).collect()}
    assert got[1] == (2.0, True)
    assert got[2] == pytest.approx((1.6, False))
    assert got[3] == (4.0, True)


def test_hill_n2_laws(spark):
    base = [(1, "a", 3.0), (1, "b", 7.0), (1, "c", 0.5)]
    scaled = [(2, n, v * 13) for _, n, v in base]
    df = spark.createDataFrame([(i, 9, "TUND", n, v) for i, n, v in base + scaled],
                               "id_sample long, id_entity long, pnv string, name string, value double")
    got = {r["id_sample"]: r["n2"] for r in modern.hill_n2(df).collect()}
    assert got[1] == pytest.approx(got[2])
    assert 1 <= got[1] <= 3


@pytest.mark.parametrize("n,t", [(1, 1), (5, 4), (15, 10), (45, 31)])
def test_split_sizes_round_half_even(spark, n, t):
    df = spark.createDataFrame([(i, i, "DESE", 2.5, True) for i in range(1, n + 1)],
                               "id_sample long, id_entity long, pnv string, n2 double, keep boolean")
    split = modern.stratified_split(df).collect()
    assert sum(r["role"] == "training" for r in split) == t
    assert len(split) == n


def test_split_is_disjoint_complete_and_keyed(spark):
    import hashlib
    ids = list(range(1000, 1100))
    df = spark.createDataFrame([(i, i // 3, "A" if i % 2 else "B", 3.0, True) for i in ids],
                               "id_sample long, id_entity long, pnv string, n2 double, keep boolean")
    split = {r["id_sample"]: (r["pnv"], r["role"]) for r in modern.stratified_split(df).collect()}
    assert sorted(split) == ids
    for label in "AB":
        members = sorted((hashlib.md5(f"254:{i}".encode()).hexdigest(), i) for i in ids
                         if (i % 2 == 1) == (label == "A"))
        quota = round(0.7 * len(members))
        expected = {i for _, i in members[:quota]}
        assert {i for i, (p, r) in split.items() if p == label and r == "training"} == expected


def test_profiles_count_absent_taxa_as_zero(spark):
    # Biome X: samples s1 {a: 60, b: 40}, s2 {a: 100}; vocabulary a, b, c (c from biome Y).
    pct = spark.createDataFrame(
        [(1, 1, "X", "a", 60.0), (1, 1, "X", "b", 40.0), (2, 2, "X", "a", 100.0), (3, 3, "Y", "c", 100.0)],
        "id_sample long, id_entity long, pnv string, name string, percent double")
    supported = spark.createDataFrame([("X", "a", 10), ("X", "b", 10), ("Y", "c", 10)],
                                      "pnv string, name string, n_samples long")
    prof = {(r["biome"], r["name"]): (r["mean_taxa"], r["sd_taxa"])
            for r in modern.biome_profiles(pct, supported).collect()}
    assert prof[("X", "a")] == pytest.approx((80.0, math.sqrt(800)))
    assert prof[("X", "b")] == pytest.approx((20.0, math.sqrt(800)))
    assert prof[("X", "c")] == (0.0, 0.0)
    assert prof[("Y", "c")][0] == 100.0 and prof[("Y", "c")][1] is None
    assert len(prof) == 6


def test_distance_example(spark):
    profiles = spark.createDataFrame(
        [("TUND", "a", 80.0, 28.284271), ("TUND", "b", 20.0, 28.284271), ("TUND", "c", 0.0, 0.0)],
        "biome string, name string, mean_taxa double, sd_taxa double")
    rows = spark.createDataFrame([(1, "a", 70.0), (1, "b", 20.0), (1, "z", 10.0),
                                  (2, "a", 70.0), (2, "b", 20.0), (2, "z", 10.0), (2, "c", 0.0)],
                                 "id_sample long, name string, percent double")
    out = {r["id_sample"]: r for r in scores_long(score_matrix(rows, profiles)).collect()}
    assert out[1]["distance"] == pytest.approx(0.347412, abs=1e-6)
    assert out[1]["simi_score"] == pytest.approx(0.996532, abs=1e-6)
    assert out[2]["distance"] == pytest.approx(out[1]["distance"])
    assert {r["biome"] for r in scores_long(score_matrix(rows, profiles)).collect()} == {"TUND"}


def test_null_spread_makes_distance_null(spark):
    profiles = spark.createDataFrame([("DESE", "a", 50.0, None), ("DESE", "b", 50.0, None)],
                                     "biome string, name string, mean_taxa double, sd_taxa double")
    rows = spark.createDataFrame([(1, "a", 100.0)], "id_sample long, name string, percent double")
    out = scores_long(score_matrix(rows, profiles)).collect()
    assert len(out) == 1 and out[0]["distance"] is None
    assert best_biomes(score_matrix(rows, profiles)).count() == 0


def _pairs(spark):
    pos, neg = [0.9, 0.8, 0.6, 0.4], [0.7, 0.5, 0.3, 0.2]
    rows = [("A", "B", i, "positive", s) for i, s in enumerate(pos)]
    rows += [("A", "B", i, "negative", s) for i, s in enumerate(neg)]
    return spark.createDataFrame(rows, "biome string, paired_biome string, id_sample long, class string, score double")


def test_roc_auc_and_median_cutpoint(spark):
    pairs = _pairs(spark)
    table = calibration.cutpoint_table(pairs).collect()[0]
    assert table["auc"] == pytest.approx(0.8125)
    assert table["cutpoint"] == pytest.approx(0.6)
    assert table["sensitivity"] == pytest.approx(0.75)
    assert table["specificity"] == pytest.approx(0.75)
    curve = roc.roc_curve(pairs, ["biome", "paired_biome"]).orderBy(F.desc("cutpoint")).collect()
    assert [r["tp"] for r in curve] == [1, 2, 2, 3, 3, 4, 4, 4]
    assert [r["fp"] for r in curve] == [0, 0, 1, 1, 2, 2, 3, 4]


def test_ties_count_half_in_auc(spark):
    rows = [("A", "B", 1, "positive", 0.5), ("A", "B", 1, "negative", 0.5)]
    pairs = spark.createDataFrame(rows, "biome string, paired_biome string, id_sample long, class string, score double")
    assert calibration.cutpoint_table(pairs).collect()[0]["auc"] == pytest.approx(0.5)


def test_median_of_even_number_of_optima(spark):
    # Optima at 0.8 and 0.4 only: the median 0.6 lies between them.
    rows = [("A", "B", 1, "positive", 0.8), ("A", "B", 2, "negative", 0.7),
            ("A", "B", 3, "positive", 0.4), ("A", "B", 4, "negative", 0.3)]
    pairs = spark.createDataFrame(rows, "biome string, paired_biome string, id_sample long, class string, score double")
    assert calibration.cutpoint_table(pairs).collect()[0]["cutpoint"] == pytest.approx(0.6)


def test_confusion_percent_rounds_half_even(spark):
    comparison = spark.createDataFrame([(1, "TUND", "TUND")] + [(i, "DESE", "TUND") for i in range(2, 9)],
                                       "id_entity long, predicted_biome string, observed_biome string")
    m = evaluation.confusion_matrix(comparison)
    assert m.count() == 100
    pct = {(r["observed_biome"], r["predicted_biome"]): r["percent"]
           for r in evaluation.confusion_percent(m).collect()}
    assert pct[("TUND", "TUND")] == 12 and pct[("TUND", "DESE")] == 88
    assert pct[("DESE", "DESE")] is None


def test_votes_break_ties_by_byte_order(spark):
    matrix = spark.createDataFrame([(1, 7, "TUND"), (2, 7, "DESE")], "id_sample long, id_entity long, pnv string")
    accepted = spark.createDataFrame([(1, 7, "TUND"), (2, 7, "DESE")], "id_sample long, id_entity long, biome string")
    row = evaluation.entity_comparison(matrix, accepted).collect()[0]
    assert (row["observed_biome"], row["predicted_biome"]) == ("DESE", "DESE")


def test_balanced_accuracy_counts_unpredicted_class_as_zero(spark):
    comparison = spark.createDataFrame([(1, "TUND", "TUND"), (2, "TUND", "DESE")],
                                       "id_entity long, predicted_biome string, observed_biome string")
    row = evaluation.accuracy_metrics(comparison).collect()[0]
    assert row["accuracy"] == pytest.approx(50.0)
    assert row["balanced_accuracy"] == pytest.approx(50.0)
    empty = evaluation.accuracy_metrics(comparison.limit(0)).collect()[0]
    assert empty["accuracy"] is None and empty["n_entities"] == 0


WIDE = "id_sample long, alba double, `b.nigra` double, cana double"


def test_counts_are_not_broadcast_to_the_metadata(spark):
    # Unpacked counts look small to the planner but may be most of the data.
    wide = materialize(spark.createDataFrame([(1, 3.0, 0.0, None), (2, 1.0, 2.0, 4.0), (2, 1.0, 2.0, 4.0)], WIDE))
    meta = spark.createDataFrame(
        [(1, 10, 100, 40.0, 20.0, "tundra"), (2, 10, 100, 40.0, 20.0, "tundra")],
        "id_sample long, id_site long, id_entity long, latitude double, longitude double, pnv string")
    prepared = modern.prepare_modern(meta, modern.counts_to_long(wide, positive_only=True))
    assert "SortMergeJoin [id_sample" in prepared._jdf.queryExecution().executedPlan().toString()
    assert sorted((r["id_sample"], r["name"], r["value"]) for r in prepared.collect()) == [
        (1, "alba", 3.0), (2, "alba", 1.0), (2, "b.nigra", 2.0), (2, "cana", 4.0)]


def test_only_repeated_count_rows_are_compared(spark):
    wide = spark.createDataFrame([(1, 3.0, 0.0, None), (2, 1.0, 2.0, 4.0), (2, 1.0, 2.0, 4.0), (3, None, None, None)], WIDE)
    counts = modern.counts_to_long(wide)
    plan = counts._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[id_sample.*?Join (\w+)", plan, re.DOTALL)[1] == "LeftSemi"
    assert sorted((r["id_sample"], r["name"], r["value"]) for r in counts.collect()) == [
        (1, "alba", 3.0), (1, "b.nigra", 0.0), (2, "alba", 1.0), (2, "b.nigra", 2.0), (2, "cana", 4.0)]
