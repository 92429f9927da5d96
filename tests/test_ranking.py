"""Bucketed ranks and lags give what a single ordered pass per group gives."""

import math
import random

from pyspark.sql import functions as F

from biomecast.operators import ranking
from biomecast.operators.ranking import bucketed_lag
from biomecast.plans import chronology


def test_cyclic_lag_matches_previous_in_ring_order(spark):
    rnd = random.Random(7)
    rows = []
    for group in range(5):
        # Unique, gapped order values; group 4 has a single row.
        orders = rnd.sample(range(200), 1 if group == 4 else rnd.randint(2, 40))
        rows += [(group, o, float(rnd.randint(0, 9))) for o in orders]
    df = spark.createDataFrame(rows, "g int, o long, v double")
    got = {(r["g"], r["o"]): r["prev"]
           for r in bucketed_lag(df, ["g"], "o", "v", F.shiftright(F.col("o"), 3), "prev", cyclic=True).collect()}
    want = {}
    for group in {g for g, _, _ in rows}:
        ring = sorted((o, v) for g, o, v in rows if g == group)
        for i, (o, _) in enumerate(ring):
            want[(group, o)] = ring[i - 1][1]
    assert got == want
    plain = {(r["g"], r["o"]): r["prev"]
             for r in bucketed_lag(df, ["g"], "o", "v", F.shiftright(F.col("o"), 3), "prev").collect()}
    firsts = {(g, min(o for gg, o, _ in rows if gg == g)) for g, _, _ in rows}
    assert {k for k, v in plain.items() if v is None} == firsts
    assert all(plain[k] == want[k] for k in want if k not in firsts)


def test_depths_are_numbered_across_any_buckets(spark):
    """Most samples lie at one depth or have none; both are split by their ids."""
    rng = random.Random(7)
    rows = [(1 + (i % 5 == 0), i << 14, rng.choice([5.0, 5.0, 5.0, None, float("nan"), rng.uniform(-3, 1e9)])) for i in range(600)]
    samples = spark.createDataFrame(rows, "id_entity long, id_sample long, depth_cm double").repartition(3)
    cores = spark.range(1, 3).withColumnRenamed("id", "id_entity")
    want = set()
    for core in (1, 2):
        mine = sorted((r for r in rows if r[0] == core), key=lambda r: (
            (2, 0.0) if r[2] is None else (1, 0.0) if math.isnan(r[2]) else (0, r[2]), r[1]))
        want |= {(r[1], k + 1) for k, r in enumerate(mine)}
    for bucket_rows in (20, 1 << 18):
        got = chronology.numbered_depths(samples, cores, bucket_rows)
        assert {(r.id_sample, r.id) for r in got.collect()} == want
    placed = ranking.with_place(samples, "depth_cm", F.col("id_sample"), 20)
    assert max(r["count"] for r in placed.groupBy("_place").count().collect()) <= 60
