"""Nearest analogues, past climate, raster lookup and GeoJSON maps on small hand-built rows."""

import json
import math
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from biomecast.plans import climate, slice_export, spatial

TAXA = [f"t{i}" for i in range(9)]
FOSSIL, MODERN = "id_sample long, name string, percent double", "id_sample long, pnv string, name string, value double"


def percentages(counts):
    return [(i, t, 100.0 * v / sum(c.values())) for i, c in counts.items() for t, v in c.items()]


def test_climate_of_a_known_gradient(spark):
    """Each taxon lives at one moisture; the line undoes the pull towards the mean."""
    rng = random.Random(6)
    rows, known = [], []
    for i in range(300):
        v = rng.random()
        share = 20 + 60 * v
        rows += [(i, "dry", 100 - share), (i, "wet", share)]
        known.append((i, "test" if i % 4 == 0 else "training", v if i != 5 else float("nan"), 7.0 if i % 2 else None))
    model = climate.ClimateModel(spark.createDataFrame(rows, "id_sample long, name string, p double"),
                                 spark.createDataFrame(known, "id_sample long, role string, mi double, map double"))
    fossil = [(1, "dry", 50.0), (1, "wet", 50.0), (2, "dry", 10.0), (2, "wet", 10.0), (2, "new", 80.0), (2, "zero", 0.0), (3, "new", 100.0)]
    got = {r.id_sample: r for r in model.estimate(spark.createDataFrame(fossil, "id_sample long, name string, p double"), ["id_sample"]).collect()}
    assert got[1].mi == pytest.approx(0.5) and got[2].mi == pytest.approx(0.5) and got[3].mi is None
    assert got[1]["map"] is None  # all training estimates are equal
    errors = {r.variable: r for r in model.test_error().collect()}
    assert errors["mi"].rmse == pytest.approx(0, abs=1e-9) and errors["mi"].n_samples == 75


def test_raster_codes_at_edges_and_gaps(spark):
    # Two tiles side by side, cells 0.1 wide, the second one narrower and with a null cell; the last row is short.
    tiles = spark.createDataFrame(
        [(1, 10.0, 50.0, 0.1, 0.1, 3, [1, 2, 3, 4, 5, 6]), (2, 10.3, 50.0, 0.1, 0.1, 2, [7, None, 8])],
        "tile_id long, x0 double, y0 double, dx double, dy double, width int, cells array<int>")
    at = {0: (10.05, 49.95, 1), 1: (10.0, 50.0, 1), 2: (10.3, 49.95, 7), 3: (10.45, 49.95, None), 4: (10.25, 49.85, 6),
          5: (10.35, 49.85, 8), 6: (10.45, 49.85, None), 7: (10.05, 49.8, None), 8: (9.99, 49.95, None), 9: (None, 49.9, None),
          10: (float("nan"), 49.9, None), 11: (1e300, -1e300, None), 12: (10.05, 49.95, 1)}
    points = spark.createDataFrame([(i, x, y) for i, (x, y, _) in at.items()], "id_sample long, longitude double, latitude double")
    assert {r.id_sample: r.code for r in spatial.codes_at_points(points, tiles).collect()} == {i: c for i, (_, _, c) in at.items()}
    assert {r.code for r in spatial.codes_at_points(points, tiles.limit(0)).collect()} == {None}


def test_every_map_file_is_geojson(spark, out_dir):
    maps = spark.range(60).select((F.col("id") % 2 * 1000.0).alias("centre"), F.col("id").alias("id_entity"), F.lit(5.5).alias("longitude"),
                                  F.col("id").cast("double").alias("latitude"), F.when(F.col("id") % 3 > 0, "TUND").otherwise("NONA").alias("predicted_biome"))
    square = [(1, 0, 0, 0.0, 0.0), (1, 0, 1, 9.0, 0.0), (1, 0, 2, 9.0, 9.0), (1, 1, 0, 1.0, 1.0), (1, 1, 1, 2.0, 1.0), (1, 1, 2, 2.0, 2.0)]
    rings = spark.createDataFrame(square, "polygon_id int, ring_id int, seq int, x double, y double")
    slice_export.write_slice_maps(maps, rings, f"{out_dir}/maps", block=10)
    files = list(Path(out_dir, "maps").glob("centre=*/*.json"))
    assert len(files) > 2
    lands = []
    for file in files:
        found = json.loads(file.read_text())
        assert found["type"] == "FeatureCollection" and len(found["features"]) <= 30
        assert all(f["type"] == "Feature" and "properties" in f for f in found["features"])
        lands += [f["geometry"]["coordinates"] for f in found["features"] if f["geometry"]["type"] == "Polygon"]
    assert lands == 2 * [[[[0, 0], [9, 0], [9, 9], [0, 0]], [[1, 1], [2, 1], [2, 2], [1, 1]]]]
    back = {r.id_entity: r for r in slice_export.read_slice_points(spark, f"{out_dir}/maps").collect()}
    assert len(back) == 60 and tuple(back[7]) == (1000.0, "1000±150yr", 7, 5.5, 7.0, "TUND", "#DFFF00") and back[0].colour is None
