"""Dating rows, entity names, depth numbering, interpolation and age-model runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from biomecast.constants import MAX_SCENARIOS, SCENARIO_ACC, SCENARIO_THICK
from biomecast.plans import age_models, chronology

DATES = ("id_date long, id_entity long, lab_num string, date_type string, depth_cm string, "
         "age_c14 string, age_calib string, error double, material string, entered_at timestamp")
ENTITIES = "id_entity long, entity_name string, site_name string, latitude double, longitude double, " \
           "elevation double, entity_type string"
T0 = dt.datetime(2000, 1, 1)


def _entities(spark, rows):
    return spark.createDataFrame([(i, n, None, lat, 0.0, None, None) for i, n, lat in rows], ENTITIES)


def test_calibration_codes_examples(spark):
    ents = _entities(spark, [(1, "A", -15.0), (2, "B", 0.0), (3, "C", 15.0), (4, "D", None)])
    rows = [(10 + e, e, "x", "Radiocarbon", "1", "100", None, 1.0, None, T0) for e in (1, 2, 3, 4)]
    rows += [(20, 2, "x", "Tephra", "1", "100", None, 1.0, None, T0),
             (21, 2, "x", "Layer counting", "1", "100", None, 1.0, None, T0),
             (22, 9, "x", "AMS", "1", "100", None, 1.0, None, T0)]
    got = {r["id_date"]: r["cc"] for r in chronology.calibration_codes(spark.createDataFrame(rows, DATES), ents).collect()}
    assert got == {11: 3, 12: 4, 13: 1, 14: 1, 20: 0, 21: 4}


def test_every_row_has_one_fate(spark):
    ents = _entities(spark, [(1, "A", 50.0)])
    # Made-up dating rows, one per rule of the cleaning order.
    rows = [(1, 9, "x", "AMS", "1", "100", None, 0.0, None, T0),
            (2, 1, "x", None, "1", "100", None, 0.5, None, T0),
            (3, 1, "x", "Hiatus", "12", None, None, None, None, T0),
            (4, 1, "x", "AMS", "1", "age not given by author", None, None, None, T0),
            (5, 1, "x", "AMS", "1", ">43000", None, None, None, T0),
            (6, 1, "x", "AMS", "1", "-888888", None, None, None, T0),
            (7, 1, "x", "AMS", "12-14", " 2500 ", "-999999", 0.5, None, T0),
            (8, 1, "x", "Radiocarbon", " 3 ", "-29", None, -3.0, None, T0),
            (9, 1, "x", "AMS", "1", None, None, None, None, T0)]
    dates = spark.createDataFrame(rows, DATES)
    clean = {r["id_date"]: r for r in chronology.clean_dates(dates, ents).collect()}
    breaks = {r["id_date"]: r["depth"] for r in chronology.hiatus_depths(dates, ents).collect()}
    rejects = {r["id_date"]: r["reason"] for r in chronology.rejected_dates(dates, ents).collect()}
    assert set(clean) == {7, 8} and breaks == {3: 12.0}
    assert rejects == {1: "no_entity", 2: "no_type", 4: "no_age", 5: "not_a_number", 6: "missing_code", 9: "no_age"}
    assert clean[7]["age"] == 2500.0 and clean[7]["depth"] is None and clean[7]["error"] == 0.5
    assert clean[8]["age"] == -29.0 and clean[8]["depth"] == 3.0 and clean[8]["error"] == 1.0


def test_calibrated_only_dates(spark):
    ents = _entities(spark, [(1, "A", 50.0)])
    # Made-up dating rows: usable calibrated ages, then rows that must not appear.
    rows = [(1, 1, "x", "AMS", "4", "not given", " 8858 ", -1.0, None, T0),
            (2, 1, "x", "AMS", "a", "-999999", "500", 7.0, None, T0),
            (3, 1, "x", "AMS", "1", "3611", "4000", None, None, T0),
            (4, 1, "x", "AMS", "1", None, "-888888", None, None, T0),
            (5, 1, "x", "Hiatus", "1", None, "500", None, None, T0),
            (6, 9, "x", "AMS", "1", None, "500", None, None, T0),
            (7, 1, "x", None, "1", None, "500", None, None, T0)]
    got = chronology.calibrated_only_dates(spark.createDataFrame(rows, DATES), ents)
    assert sorted((r["id_date"], r["age"], r["error"], r["depth"]) for r in got.collect()) == [
        (1, 8858.0, 1.0, 4.0), (2, 500.0, 7.0, None)]


def test_clean_names_fold_and_flag_collisions(spark):
    ents = _entities(spark, [(1, " LAC D'ÉTÉ ", 0.0), (2, "LACDETE", 0.0), (3, "ØRESUND/ŁÓDŹ", 0.0), (4, "!!!", 0.0)])
    got = {r["id_entity"]: (r["clean_name"], r["collides"]) for r in chronology.entity_names(ents).collect()}
    assert got == {1: ("LACDETE", True), 2: ("LACDETE", True), 3: ("ORESUNDLODZ", False), 4: ("", False)}


def test_numbered_depths_match_sorting(spark):
    samples = spark.createDataFrame(
        [(10, 1, 5.5, "1", 1.0), (11, 1, None, "1", 1.0), (12, 1, 2.0, "1", 1.0), (13, 1, 5.5, "1", 1.0),
         (9, 1, 250.0, "1", 1.0), (20, 2, 1.0, "1", 1.0), (30, 7, 1.0, "1", 1.0)],
        "id_sample long, id_entity long, depth_cm double, age string, thickness_cm double")
    ents = _entities(spark, [(1, "A", 0.0), (2, "B", 0.0)])
    got = {r["id_sample"]: r["id"] for r in chronology.numbered_depths(samples, ents).collect()}
    assert got == {12: 1, 10: 2, 13: 3, 9: 4, 11: 5, 20: 1}


def test_interpolation_example_and_hiatus(spark):
    clean = spark.createDataFrame([(1, 1, "A", "x", 100.0, 1.0, 10.0, 1), (2, 1, "A", "y", 500.0, 1.0, 30.0, 1),
                                   (3, 2, "B", "x", 100.0, 1.0, 10.0, 1), (4, 2, "B", "y", 500.0, 1.0, 30.0, 1)],
                                  "id_date long, id_entity long, entity_name string, lab_num string, age double, "
                                  "error double, depth double, cc int")
    numbered = spark.createDataFrame([(e, 10 * e + k, k, d) for e in (1, 2) for k, d in enumerate([5.0, 10.0, 20.0, 25.0])],
                                     "id_entity long, id_sample long, id int, depth double")
    breaks = spark.createDataFrame([(9, 2, 25.0)], "id_date long, id_entity long, depth double")
    got = {(r["id_entity"], r["depth"]): r["age"]
           for r in chronology.interpolated_ages(numbered, clean, breaks).collect()}
    assert [got[(1, d)] for d in (5.0, 10.0, 20.0, 25.0)] == [None, 100.0, 300.0, 400.0]
    assert [got[(2, d)] for d in (5.0, 10.0, 20.0, 25.0)] == [None, 100.0, None, None]


def test_scenarios_default_grid():
    acc = list(range(5, 100, 10))
    thick = list(range(10, 101, 5))
    assert len(acc) * len(thick) == 190 <= MAX_SCENARIOS
    assert SCENARIO_ACC[0] == 5 and SCENARIO_THICK[0] == 10


def test_scenario_rows(spark):
    summary = spark.createDataFrame([(1, True), (2, False)], "id_entity long, written boolean")
    rows = chronology.scenario_grid(summary, SCENARIO_ACC, SCENARIO_THICK, MAX_SCENARIOS).collect()
    assert len(rows) == 190 and {r["id_entity"] for r in rows} == {1}
    first = min(rows, key=lambda r: r["scenario"])
    assert (first["acc"], first["thick"]) == (5.0, 10.0)
    capped = chronology.scenario_grid(summary, SCENARIO_ACC, SCENARIO_THICK, 7).collect()
    assert [(r["acc"], r["thick"]) for r in sorted(capped, key=lambda r: r["scenario"])][-1] == (5.0, 40.0)


def test_failing_model_does_not_stop_others(spark):
    clean = spark.createDataFrame([(1, 1, "A", "x", 100.0, 1.0, 10.0, 1), (2, 1, "A", "y", 500.0, 1.0, 30.0, 1),
                                   (3, 2, "B", "x", 100.0, 1.0, 10.0, 1)],
                                  "id_date long, id_entity long, entity_name string, lab_num string, age double, "
                                  "error double, depth double, cc int")
    numbered = spark.createDataFrame([(1, 1, 1, 20.0), (2, 2, 1, 20.0)], "id_entity long, id_sample long, id int, depth double")
    breaks = spark.createDataFrame([], "id_date long, id_entity long, depth double")
    ids = spark.createDataFrame([(1,), (2,)], "id_entity long")
    status = {r["id_entity"]: r for r in age_models.run_status(
        age_models.run_per_entity(clean, breaks, numbered, ids)).collect()}
    assert status[1]["status"] == "ok" and status[1]["n_ages"] == 1
    assert status[2]["status"] == "failed" and "two dated depths" in status[2]["message"]


def test_merge_by_key_is_idempotent(spark):
    current = spark.createDataFrame([(1, 10.0), (2, 20.0)], "id_date long, age double")
    updates = spark.createDataFrame([(2, 21.0), (3, 30.0)], "id_date long, age double")
    once = chronology.merge_by_key(current, updates, "id_date")
    twice = chronology.merge_by_key(once, updates, "id_date")
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [(1, 10.0), (2, 21.0), (3, 30.0)]


@pytest.fixture()
def age_inputs(spark):
    summary = spark.createDataFrame([(1, "A", True), (2, "B", True), (3, "B", False), (4, "", True)],
                                    "id_entity long, clean_name string, written boolean")
    clean = spark.createDataFrame([(1, "x, \"1\"", 100.0, 1.0, 10.0, 1), (2, None, 50.5, 1.0, 3.0, 1), (4, "z", 70.0, 1.0, None, 1)],
                                  "id_entity long, lab_num string, age double, error double, depth double, cc int")
    numbered = spark.range(1, 26).selectExpr("1L AS id_entity", "CAST(id AS int) AS id", "id / 2 AS depth").union(
        spark.sql("SELECT 2L, 1, CAST(2.0 AS double)"))
    breaks = spark.createDataFrame([(2, 1.0), (3, 9.0)], "id_entity long, depth double")
    return summary, clean, numbered, breaks


def _rows(tables):
    return {name: sorted(map(tuple, df.collect()), key=str) for name, df in tables.items()}


def _interpolate_by_hand(dates, breaks, depth):
    """Age at ``depth`` from (depth, age) dates and hiatus depths, written plainly."""
    seg = sum(1 for h in breaks if h <= depth)
    same = [(d, a) for d, a in dates if sum(1 for h in breaks if h <= d) == seg]
    at = [a for d, a in same if d == depth]
    if at:
        return sum(at) / len(at)
    above = [d for d, _ in same if d < depth]
    below = [d for d, _ in same if d > depth]
    if not above or not below:
        return None
    d1, d2 = max(above), min(below)
    a1 = sum(a for d, a in same if d == d1) / sum(1 for d, _ in same if d == d1)
    a2 = sum(a for d, a in same if d == d2) / sum(1 for d, _ in same if d == d2)
    return a1 + (depth - d1) * (a2 - a1) / (d2 - d1)


@pytest.mark.parametrize("folder, bucket_rows", [("sf0.001", 1 << 18), ("sf0.001", 50), ("odd", 400)])
def test_interpolation_matches_by_hand_on_tables(spark, data_dir, folder, bucket_rows):
    from biomecast.sources.tables import Tables
    t = Tables(spark, f"{data_dir}/{folder}")
    clean = chronology.clean_dates(t.core_dates, t.fossil_entities)
    breaks = chronology.hiatus_depths(t.core_dates, t.fossil_entities)
    numbered = chronology.numbered_depths(t.fossil_samples, t.fossil_entities)
    got = {r["id_sample"]: r["age"] for r in chronology.interpolated_ages(numbered, clean, breaks, bucket_rows).collect()}
    dates, cuts = {}, {}
    for r in clean.where(F.col("depth").isNotNull()).collect():
        dates.setdefault(r["id_entity"], []).append((r["depth"], r["age"]))
    for r in breaks.where(F.col("depth").isNotNull()).collect():
        cuts.setdefault(r["id_entity"], set()).add(r["depth"])
    rows = numbered.where(F.col("depth").isNotNull()).collect()
    assert len(got) == len(rows) and any(v is not None for v in got.values())
    for r in rows:
        want = _interpolate_by_hand(dates.get(r["id_entity"], []), cuts.get(r["id_entity"], set()), r["depth"])
        assert (got[r["id_sample"]] is None) == (want is None), r
        if want is not None:
            assert got[r["id_sample"]] == pytest.approx(want, rel=1e-9, abs=1e-9)


def test_model_ages_fill_missing_table_ages(spark):
    samples = spark.createDataFrame(
        [(1, 1, 10.0, "120"), (2, 1, 20.0, "NA"), (3, 1, 25.0, None), (4, 1, 40.0, " 5e3"), (5, 2, 5.0, "")],
        "id_sample long, id_entity long, depth_cm double, age string")
    model = spark.createDataFrame([(1, 100.0), (2, 200.0), (3, 250.0), (4, None)], "id_sample long, age double")
    got = {r["id_sample"]: (r["table_age"], r["model_age"], r["age"], r["age_source"])
           for r in chronology.sample_ages_with_model(samples, model).collect()}
    assert got == {1: (120.0, 100.0, 120.0, "table"), 2: (None, 200.0, 200.0, "model"),
                   3: (None, 250.0, 250.0, "model"), 4: (5000.0, None, 5000.0, "table"),
                   5: (None, None, None, None)}


def test_entity_without_samples_has_a_status(spark):
    clean = spark.createDataFrame([(1, 1, "A", "x", 100.0, 1.0, 10.0, 1), (2, 1, "A", "y", 500.0, 1.0, 30.0, 1)],
                                  "id_date long, id_entity long, entity_name string, lab_num string, age double, "
                                  "error double, depth double, cc int")
    numbered = spark.createDataFrame([], "id_entity long, id_sample long, id int, depth double")
    breaks = spark.createDataFrame([], "id_date long, id_entity long, depth double")
    ids = spark.createDataFrame([(1,)], "id_entity long")
    rows = age_models.run_per_entity(clean, breaks, numbered, ids).collect()
    assert [(r["id_entity"], r["id"], r["status"]) for r in rows] == [(1, None, "ok")]


def test_cutoff_is_utc_in_any_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        seconds = spark.range(1).select(chronology.utc_timestamp("2015-01-01 00:00:00").cast("long")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert seconds == 1420070400


def test_model_ages_come_from_calibrated_dates_alone(spark):
    ents = spark.createDataFrame([(1, "A", 50.0)], "id_entity long, entity_name string, latitude double")
    dates = spark.createDataFrame(
        [(1, 1, "AMS", "0", "9000", " 10200 "), (2, 1, "AMS", "10", "9100", "10400"), (3, 1, "AMS", "5", "9050", None),
         (4, 1, "AMS", "5", "9050", "-999999"), (5, 1, "Hiatus", "50", None, "1"), (6, 1, None, "5", None, "7"),
         (7, 2, "AMS", "5", None, "8")],
        "id_date long, id_entity long, date_type string, depth_cm string, age_c14 string, age_calib string")
    samples = spark.createDataFrame([(1, 1, 5.0)], "id_sample long, id_entity long, depth_cm double")
    clean = chronology.calibrated_dates(dates, ents)
    assert sorted((r["id_date"], r["age"]) for r in clean.collect()) == [(1, 10200.0), (2, 10400.0)]
    ages = chronology.interpolated_ages(chronology.numbered_depths(samples, ents), clean,
                                        chronology.hiatus_depths(dates, ents))
    assert [r["age"] for r in ages.collect()] == [10300.0]
