"""Categorical biome raster and land polygons as tables.

Tiles explode into cell rows; land polygons arrive as vertex rows. The land
mask never pairs cells with edges: for each grid row, the edge crossings of
every polygon are turned into 'inside' intervals (even-odd rule), and each cell
looks only at the few intervals of its row and longitude band.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from biomecast.constants import CLIP_EXTENT, COARSEN_FACTORS, DISPLAY_BREAKS
from biomecast.operators.ranking import bucketed_lag, bucketed_row_number
from biomecast.session import materialize

CELL_COLUMNS = ["gx", "gy", "x", "y", "code"]


def cell_points(tiles: DataFrame) -> DataFrame:
    """One row per non-null cell at its centre, with its grid position and code."""
    col = F.col("_i") % F.col("width")
    row = F.floor(F.col("_i") / F.col("width"))
    return (tiles.select("gx0", "gy0", "x0", "y0", "dx", "dy", "width",
                         F.posexplode("cells").alias("_i", "code"))
                 .where(F.col("code").isNotNull())
                 .select((F.col("gx0") + col).cast("long").alias("gx"),
                         (F.col("gy0") + row).cast("long").alias("gy"),
                         (F.col("x0") + (col + 0.5) * F.col("dx")).alias("x"),
                         (F.col("y0") - (row + 0.5) * F.col("dy")).alias("y"),
                         "code", F.col("dx").alias("resolution")))


def vertex_bounds(rings: DataFrame) -> dict[str, float]:
    """Bounding box of all vertices: one aggregate row, read on the driver."""
    r = rings.agg(F.min("x").alias("x_min"), F.max("x").alias("x_max"),
                  F.min("y").alias("y_min"), F.max("y").alias("y_max")).first()
    return r.asDict()


def crop_to_bounds(cells: DataFrame, bounds: dict[str, float]) -> DataFrame:
    """Cells whose centre lies in the box, bounds included (literal filter)."""
    return cells.where(F.col("x").between(bounds["x_min"], bounds["x_max"])
                       & F.col("y").between(bounds["y_min"], bounds["y_max"]))


# A ring's vertices are ordered in blocks of this many consecutive sequence
# numbers (as a power of two), so one very long ring is not ordered by a
# single task.
SEQ_BLOCK_BITS = 10


def _neighbour(vertices: DataFrame, keys: Sequence[str], after: bool, bits: int) -> DataFrame:
    """Add ``_nb``, the struct ``(x, y)`` of the previous (or next) vertex of the ring.

    The ring is closed: the first vertex's previous one is the last, and the
    last vertex's next one is the first. Sequence numbers must be unique.
    """
    seq = F.col("seq").cast("long")
    order = -seq if after else seq
    block = F.shiftright(seq, bits)
    d = vertices.withColumn("_pt", F.struct("x", "y")).withColumn("_order", order)
    return bucketed_lag(d, keys, "_order", "_pt", -block if after else block, "_nb",
                        cyclic=True).drop("_pt", "_order")


def ring_edges(rings: DataFrame) -> DataFrame:
    """Edges between consecutive vertices of each ring, closing last to first."""
    v = rings.select("polygon_id", "ring_id", "seq", "x", "y").distinct()
    return (_neighbour(v, ["polygon_id", "ring_id"], after=True, bits=SEQ_BLOCK_BITS)
            .select("polygon_id", "ring_id", F.col("x").alias("x1"), F.col("y").alias("y1"),
                    F.col("_nb.x").alias("x2"), F.col("_nb.y").alias("y2")))


# Edges and grid rows meet on latitude bands of this many degrees.
BAND_DEGREES = 1.0
# Land intervals of a grid row are listed per longitude band of this many degrees.
SPAN_DEGREES = 10.0


def land_mask(cells: DataFrame, rings: DataFrame) -> DataFrame:
    """Cells whose centre is on land: inside an odd number of a polygon's ring edges.

    Edge (x1, y1)-(x2, y2) counts for centre (x, y) when ``(y1 > y) != (y2 > y)``
    and ``x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)``. Holes are rings of the
    same polygon, so the even-odd count excludes them.
    """
    edges = ring_edges(rings)
    band_lo = F.floor(F.least("y1", "y2") / BAND_DEGREES)
    band_hi = F.floor(F.greatest("y1", "y2") / BAND_DEGREES)
    edge_bands = (edges.where(F.col("y1") != F.col("y2"))
                       .withColumn("band", F.explode(F.sequence(band_lo.cast("long"), band_hi.cast("long")))))
    rows = cells.select("y").distinct().withColumn("band", F.floor(F.col("y") / BAND_DEGREES).cast("long"))
    crossings = (rows.join(edge_bands, "band")
                     .where((F.col("y1") > F.col("y")) != (F.col("y2") > F.col("y")))
                     .select("y", "polygon_id",
                             (F.col("x1") + (F.col("y") - F.col("y1")) * (F.col("x2") - F.col("x1"))
                              / (F.col("y2") - F.col("y1"))).alias("xc")))
    # Per grid row and polygon, sorted crossings c_1..c_m: a point x in
    # [c_k, c_k+1) has m - k crossings to its right, so it is inside when m - k is odd.
    w = Window.partitionBy("y", "polygon_id").orderBy("xc")
    spans = (crossings.withColumn("_k", F.row_number().over(w))
                      .withColumn("_m", F.count(F.lit(1)).over(Window.partitionBy("y", "polygon_id")))
                      .withColumn("_next", F.lead("xc").over(w))
                      .where((F.col("_next").isNotNull()) & (((F.col("_m") - F.col("_k")) % 2) == 1)))
    # Each grid row's intervals are kept in short lists per longitude band. They are
    # few next to the cells; stored, their size is known, and while it is small the
    # join below leaves the cells where they are.
    low, high = (F.floor(F.col(c) / SPAN_DEGREES) for c in ("xc", "_next"))
    inside = materialize(spans.select("y", F.struct(F.col("xc").alias("west"), F.col("_next").alias("east")).alias("span"),
                                      F.explode(F.sequence(low, high)).alias("band"))
                              .groupBy("y", "band").agg(F.collect_list("span").alias("spans")))
    on_land = F.exists("spans", lambda s: (s["west"] <= F.col("x")) & (F.col("x") < s["east"]))
    return (cells.withColumn("band", F.floor(F.col("x") / SPAN_DEGREES)).join(inside, ["y", "band"]).where(on_land)
                 .select("gx", "gy", "x", "y", "code", "resolution"))


def display_classes(cells: DataFrame, breaks: Sequence[int] = DISPLAY_BREAKS) -> DataFrame:
    """Class among right-closed intervals of ``breaks``; the first includes the lowest break."""
    arr = F.array(*[F.lit(b) for b in breaks])
    below = F.size(F.filter(arr, lambda b: b < F.col("code")))
    in_range = (F.col("code") >= breaks[0]) & (F.col("code") <= breaks[-1])
    return cells.select("gx", "gy", "code",
                        F.when(in_range, F.greatest(F.lit(1), below)).cast("int").alias("class"))


def named_cells(cells: DataFrame, legend: DataFrame) -> DataFrame:
    """Cells whose code has a legend row, with its label and the cell size.

    The legend holds one row per raster code, so it is broadcast.
    """
    return (cells.join(F.broadcast(legend.select("code", "label")), "code")
                 .select("gx", "gy", "x", "y", "code", "label", "resolution"))


def code_counts(cells: DataFrame, legend: DataFrame) -> DataFrame:
    counts = cells.groupBy("code").agg(F.count(F.lit(1)).alias("n_cells"))
    return (counts.join(F.broadcast(legend.select("code", "label")), "code", "left")
                  .select("code", "n_cells", F.col("label").isNotNull().alias("in_legend"), "label"))


def coarsen(cells: DataFrame, factors: Sequence[int] = COARSEN_FACTORS) -> DataFrame:
    """Most frequent code per block of ``factor`` x ``factor`` cells, ties to the lowest code.

    Code counts are aggregated once at the finest factor; a coarser factor
    that is a multiple of it is rolled up from those counts.
    """
    factors = sorted(factors)
    base = factors[0]
    fine = (cells.groupBy(F.floor(F.col("gx") / base).alias("bx"), F.floor(F.col("gy") / base).alias("by"),
                          "code").agg(F.count(F.lit(1)).alias("n")))
    out = None
    for f in factors:
        if f % base == 0:
            m = f // base
            counts = fine.groupBy(F.floor(F.col("bx") / m).alias("cx"), F.floor(F.col("by") / m).alias("cy"),
                                  "code").agg(F.sum("n").alias("n"))
        else:
            counts = cells.groupBy(F.floor(F.col("gx") / f).alias("cx"), F.floor(F.col("gy") / f).alias("cy"),
                                   "code").agg(F.count(F.lit(1)).alias("n"))
        pick = F.max(F.struct(F.col("n"), (-F.col("code")).alias("neg_code")))
        block = (counts.groupBy("cx", "cy").agg(pick.alias("_w"), F.sum("n").alias("n_cells"))
                       .select(F.lit(f).cast("int").alias("factor"), F.col("cx").cast("long"),
                               F.col("cy").cast("long"), (-F.col("_w.neg_code")).cast("int").alias("code"),
                               F.col("n_cells").cast("long")))
        out = block if out is None else out.unionByName(block)
    return out


def clip_rings(rings: DataFrame, extent: dict[str, float] = CLIP_EXTENT) -> DataFrame:
    """Clip each ring to a rectangle, one boundary at a time (Sutherland-Hodgman).

    For each boundary, every vertex looks at its predecessor (the last vertex
    for the first): an inside vertex emits the crossing first when the
    predecessor is outside, then itself; an outside vertex after an inside
    one emits the crossing. Rings left with fewer than three vertices vanish.
    """
    keys = ["polygon_id", "ring_id"]
    cur = rings.select(*keys, F.col("seq").cast("long").alias("seq"), "x", "y").distinct()
    planes = [("x", ">=", extent["x_min"]), ("x", "<=", extent["x_max"]),
              ("y", ">=", extent["y_min"]), ("y", "<=", extent["y_max"])]
    # Each pass doubles the sequence numbers, so the block width doubles too.
    for step, (axis, op, bound) in enumerate(planes):
        d = (_neighbour(cur, keys, after=False, bits=SEQ_BLOCK_BITS + step)
             .withColumn("px", F.col("_nb.x")).withColumn("py", F.col("_nb.y")).drop("_nb"))

        def inside(c):
            return c >= bound if op == ">=" else c <= bound

        cin = inside(F.col(axis))
        pin = inside(F.col("p" + axis))
        if axis == "x":
            t = (F.lit(bound) - F.col("px")) / (F.col("x") - F.col("px"))
            ix, iy = F.lit(bound), F.col("py") + t * (F.col("y") - F.col("py"))
        else:
            t = (F.lit(bound) - F.col("py")) / (F.col("y") - F.col("py"))
            ix, iy = F.col("px") + t * (F.col("x") - F.col("px")), F.lit(bound)
        crossing = F.struct(F.lit(0).alias("k"), ix.alias("x"), iy.alias("y"))
        itself = F.struct(F.lit(1).alias("k"), F.col("x").alias("x"), F.col("y").alias("y"))
        emitted = (F.when(cin & ~pin, F.array(crossing, itself))
                    .when(cin, F.array(itself))
                    .when(~cin & pin, F.array(crossing))
                    .otherwise(F.array().cast("array<struct<k:int,x:double,y:double>>")))
        # Each pass reads its input in several branches (rows, block ends,
        # carries); materialising every pass keeps four nested passes from
        # multiplying the work. Vertex tables are small next to rasters.
        cur = materialize(d.select(*keys, "seq", F.inline(emitted))
                           .select(*keys, (F.col("seq") * 2 + F.col("k")).alias("seq"), "x", "y"))
    bits = SEQ_BLOCK_BITS + len(planes)
    kept = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 3).select(*keys)
    numbered = bucketed_row_number(cur.join(kept, keys, "left_semi"), keys, [F.col("seq")],
                                   F.shiftright(F.col("seq"), bits), name="_rn")
    return numbered.select(F.col("polygon_id").cast("int"), F.col("ring_id").cast("int"),
                           (F.col("_rn") - 1).cast("int").alias("seq"), "x", "y")


def codes_at_points(points: DataFrame, tiles: DataFrame, key: str = "id_sample") -> DataFrame:
    """``key`` and ``code`` of the raster cell under each point (``longitude``, ``latitude``).

    A cell holds its west and north edge. Points in no cell, or in one without
    a code, have a null code. Tiles and points meet in grid squares as large as
    the largest tile, so each tile lies in a few squares and each point in one;
    then the cell's place in the tile's array is computed and read, and no tile
    is taken apart.
    """
    rows = F.ceil(F.size("cells") / F.col("width"))
    boxes = materialize(tiles.select("tile_id", "x0", "y0", "dx", "dy", F.col("width").cast("long").alias("width"),
                                     rows.alias("height"), F.size("cells").alias("size")))
    largest = boxes.agg(F.max(F.col("width") * F.col("dx")).alias("x"), F.max(F.col("height") * F.col("dy")).alias("y")).first()
    if largest["x"] is None:
        return points.select(key, F.lit(None).cast("int").alias("code"))

    def squares(low: Column, high: Column, size: float) -> Column:
        return F.explode(F.sequence(F.floor(low / size), F.floor(high / size)))

    # Half a cell more on each side, so that rounding hides no tile from a point on its edge.
    x, y, dx, dy = (F.col(c) for c in ("x0", "y0", "dx", "dy"))
    boxes = (boxes.withColumn("_sx", squares(x - dx / 2, x + (F.col("width") + 0.5) * dx, largest["x"]))
                  .withColumn("_sy", squares(y - (F.col("height") + 0.5) * dy, y + dy / 2, largest["y"])))
    lon, lat = F.col("longitude"), F.col("latitude")
    asked = points.select(key, "longitude", "latitude", F.floor(lon / largest["x"]).alias("_sx"), F.floor(lat / largest["y"]).alias("_sy"))

    def holding(guess: Column, count: Column, holds: Callable[[Column], Column]) -> Column:
        near = F.array(guess, guess - 1, guess + 1)
        return F.get(F.filter(near, lambda i: (i >= 0) & (i < count) & holds(i)), F.lit(0))

    column = holding(F.floor((lon - x) / dx), F.col("width"),
                     lambda i: (x + (i + 0.5) * dx - dx / 2 <= lon) & (lon < x + (i + 0.5) * dx + dx / 2))
    row = holding(F.floor((y - lat) / dy), F.col("height"),
                  lambda i: (y - (i + 0.5) * dy - dy / 2 < lat) & (lat <= y - (i + 0.5) * dy + dy / 2))
    place = (row * F.col("width") + column).cast("int")
    found = (asked.join(boxes, ["_sx", "_sy"]).select(key, "tile_id", place.alias("place"), "size").where("place < size")
                  .groupBy(key).agg(F.min(F.struct("tile_id", "place")).alias("_at")).select(key, "_at.*"))
    codes = found.join(tiles.select("tile_id", "cells"), "tile_id").select(key, F.get("cells", "place").alias("code"))
    return points.select(key).join(codes, key, "left")


def map_agreement(samples: DataFrame, codes: DataFrame, legend: DataFrame) -> DataFrame:
    """Whether the raster's label under each sample equals its observed biome ``pnv``; null without a label."""
    named = codes.join(F.broadcast(legend.select("code", "label")), "code", "left")
    return (samples.select("id_sample", "pnv").join(named, "id_sample")
                   .select("id_sample", "pnv", "code", "label", (F.col("label") == F.col("pnv")).alias("agrees")))


def agreement_by_biome(agreement: DataFrame) -> DataFrame:
    """Share of agreeing samples among those with a raster label, per observed biome."""
    return (agreement.groupBy("pnv").agg(F.count("agrees").alias("n_labelled"), F.count_if("agrees").alias("n_agreeing"))
                     .withColumn("share", F.try_divide("n_agreeing", "n_labelled")))
