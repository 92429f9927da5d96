"""Raster cells, land mask, polygon clipping, classes and coarsening."""

import random

import pytest

from biomecast.plans import spatial

RINGS = "polygon_id int, ring_id int, seq int, x double, y double"
TILES = "tile_id long, gx0 long, gy0 long, x0 double, y0 double, dx double, dy double, width int, cells array<int>"

# Polygon 1: a concave outer ring with a square hole; polygon 2: a triangle overlapping it.
SHAPES = [
    (1, 0, [(0, 0), (10, 0), (10, 10), (5, 4), (0, 10)]),
    (1, 1, [(2, 1), (4, 1), (4, 3), (2, 3)]),
    (2, 0, [(8, 1), (14, 1), (11, 6)]),
]


def _rings(spark, stride=1):
    return spark.createDataFrame([(p, r, 5 + i * stride, float(x), float(y))
                                  for p, r, pts in SHAPES for i, (x, y) in enumerate(pts)], RINGS)


# Blocks of two sequence numbers and gaps between them make every ring span
# several blocks, so the carries between blocks (and around the ring) are used.
BLOCKS = pytest.mark.parametrize("bits,stride", [(10, 1), (1, 1), (1, 3)])


def _inside(x, y):
    for pid in {p for p, _, _ in SHAPES}:
        n = 0
        for p, _, pts in SHAPES:
            if p != pid:
                continue
            for i, (x1, y1) in enumerate(pts):
                x2, y2 = pts[(i + 1) % len(pts)]
                if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
                    n += 1
        if n % 2 == 1:
            return True
    return False


def test_cell_points(spark):
    tiles = spark.createDataFrame([(0, 10, 20, 0.0, 5.0, 1.0, 0.5, 2, [1, None, 3, 4, 5])], TILES)
    got = sorted(tuple(r) for r in spatial.cell_points(tiles).select(*spatial.CELL_COLUMNS).collect())
    assert got == [(10, 20, 0.5, 4.75, 1), (10, 21, 0.5, 4.25, 3), (10, 22, 0.5, 3.75, 5), (11, 21, 1.5, 4.25, 4)]


@BLOCKS
def test_land_mask_matches_brute_force(spark, monkeypatch, bits, stride):
    monkeypatch.setattr(spatial, "SEQ_BLOCK_BITS", bits)
    width, height, d = 32, 24, 0.5
    rnd = random.Random(3)
    cells = [rnd.choice([None, 1, 2]) for _ in range(width * height)]
    tiles = spark.createDataFrame([(0, 0, 0, -1.0, 11.0, d, d, width, cells)], TILES)
    points = spatial.cell_points(tiles)
    got = sorted((r["gx"], r["gy"]) for r in spatial.land_mask(points, _rings(spark, stride)).collect())
    want = sorted((r["gx"], r["gy"]) for r in points.collect() if _inside(r["x"], r["y"]))
    assert got == want and 0 < len(want) < len(cells)


def _clip(pts, ext):
    def clip_one(poly, inside, cross):
        out = []
        for i, cur in enumerate(poly):
            prev = poly[i - 1]
            if inside(cur):
                if not inside(prev):
                    out.append(cross(prev, cur))
                out.append(cur)
            elif inside(prev):
                out.append(cross(prev, cur))
        return out

    def xcut(b):
        return lambda p, c: (b, p[1] + (b - p[0]) / (c[0] - p[0]) * (c[1] - p[1]))

    def ycut(b):
        return lambda p, c: (p[0] + (b - p[1]) / (c[1] - p[1]) * (c[0] - p[0]), b)

    x0, x1, y0, y1 = ext["x_min"], ext["x_max"], ext["y_min"], ext["y_max"]
    for inside, cross in [(lambda p: p[0] >= x0, xcut(x0)), (lambda p: p[0] <= x1, xcut(x1)),
                          (lambda p: p[1] >= y0, ycut(y0)), (lambda p: p[1] <= y1, ycut(y1))]:
        pts = clip_one(pts, inside, cross) if pts else pts
    return pts


@BLOCKS
def test_clip_matches_reference_algorithm(spark, monkeypatch, bits, stride):
    monkeypatch.setattr(spatial, "SEQ_BLOCK_BITS", bits)
    ext = {"x_min": 1.0, "x_max": 9.0, "y_min": 0.5, "y_max": 7.0}
    got = {}
    for r in spatial.clip_rings(_rings(spark, stride), ext).orderBy("polygon_id", "ring_id", "seq").collect():
        got.setdefault((r["polygon_id"], r["ring_id"]), []).append((r["x"], r["y"]))
    want = {}
    for p, ring, pts in SHAPES:
        out = _clip([(float(x), float(y)) for x, y in pts], ext)
        if len(out) >= 3:
            want[(p, ring)] = out
    assert got.keys() == want.keys()
    for k in want:
        assert [v for pt in got[k] for v in pt] == pytest.approx([v for pt in want[k] for v in pt])


def test_ring_outside_extent_vanishes(spark):
    rings = spark.createDataFrame([(5, 0, i, x, y) for i, (x, y) in enumerate([(300.0, 0.0), (310.0, 0.0), (305.0, 5.0)])],
                                  RINGS)
    assert spatial.clip_rings(rings).count() == 0


def test_display_classes(spark):
    cells = spark.createDataFrame([(i, 0, c) for i, c in enumerate([0, 1, 5, 7, 32, 33])], "gx long, gy long, code int")
    assert [r["class"] for r in spatial.display_classes(cells).orderBy("gx").collect()] == [1, 1, 5, 5, 21, None]


def test_coarsen_ties_go_to_lowest_code(spark):
    cells = spark.createDataFrame([(0, 0, 5), (1, 0, 3), (2, 0, 5), (3, 0, 3), (25, 0, 9)], "gx long, gy long, code int")
    got = {(r["factor"], r["cx"]): (r["code"], r["n_cells"]) for r in spatial.coarsen(cells).collect()}
    assert got == {(10, 0): (3, 4), (10, 2): (9, 1), (20, 0): (3, 4), (20, 1): (9, 1)}
