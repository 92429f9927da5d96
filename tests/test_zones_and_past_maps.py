"""Pollen zones and gridded biome maps against plain versions on small rows."""

import math
import random

import pytest

from biomecast.plans import past_maps

PERCENT = "id_sample long, id_entity long, age double, name string, percent double"


def zones_by_hand(samples, n_zones):
    """Merges the cheapest neighbours, measuring every zone's scatter anew each time."""
    def scatter(zone):
        taxa = {t for s in zone for t in s}
        means = {t: sum(s.get(t, 0.0) for s in zone) / len(zone) for t in taxa}
        return sum((s.get(t, 0.0) - means[t]) ** 2 for s in zone for t in taxa)
    found = [[s] for s in samples]
    while len(found) > n_zones:
        added = [round(scatter(a + b) - scatter(a) - scatter(b), 9) for a, b in zip(found, found[1:])]
        i = added.index(min(added))
        found[i:i + 2] = [found[i] + found[i + 1]]
    return [len(z) for z in found]


def test_cells_take_the_nearest_core(spark):
    rng = random.Random(8)
    cores = [(6000.0, i, rng.uniform(-180, 180), rng.uniform(40, 88), f"b{i % 4}") for i in range(150)]
    # A tie, the same place one turn further, a second slice, and a core without a position.
    cores += [(0.0, 8, 10.0, 50.5, "x"), (0.0, 7, 11.0, 50.5, "y"), (0.0, 9, -170.0, 60.0, "z"), (0.0, 1, None, 50.0, "w")]
    cells = [(x + 0.5, y + 0.5) for x in range(-10, 200, 7) for y in range(40, 75, 3)] + [(10.5, 50.5), (190.5, 60.5)]

    def km(x, y, lon, lat):
        a, b = ((math.cos(math.radians(q)) * math.cos(math.radians(p)), math.cos(math.radians(q)) * math.sin(math.radians(p)),
                 math.sin(math.radians(q))) for p, q in ((x, y), (lon, lat)))
        return 6371 * 2 * math.asin(min(1.0, math.dist(a, b) / 2))
    want = {}
    for centre in (0.0, 6000.0):
        for x, y in cells:
            near = min((round(km(x, y, lon, lat), 3), i, b) for c, i, lon, lat, b in cores if c == centre and lon is not None)
            if near[0] <= 500:
                want[centre, x, y] = near
    got = past_maps.nearest_core_maps(
        spark.createDataFrame(cores, "centre double, id_entity long, longitude double, latitude double, predicted_biome string"),
        spark.createDataFrame(cells, "x double, y double")).collect()
    assert len(got) == len(want)
    for r in got:
        km_wanted, entity, biome = want[r.centre, r.x, r.y]
        assert (r.id_entity, r.predicted_biome, r.distance_km) == (entity, biome, pytest.approx(km_wanted, abs=1e-3))
    assert want[0.0, 10.5, 50.5][1] == 7 and (0.0, 190.5, 60.5) in want
