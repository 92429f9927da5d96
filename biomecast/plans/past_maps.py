"""Gridded maps of past biomes: each land cell takes the biome of the nearest core.

Cores are first gathered into one-degree squares. A square's centre bounds the
distance to all cores inside, so each cell only needs the cores of the few
squares that may hold its nearest one. The numbers of cells and squares are
fixed by the region; only the last comparison grows with the cores.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.constants import EARTH_RADIUS_KM, REGION
from biomecast.plans.spatial import land_mask
from biomecast.session import materialize

# No point of a one-degree square is farther than this from its centre (km).
SQUARE_RADIUS = 79.0
KM_PER_DEGREE = 111.0


def great_circle_km(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Distance on a sphere; longitudes may differ by full turns."""
    lat1, lat2 = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def land_cells(spark: SparkSession, rings: DataFrame, region: dict = REGION) -> DataFrame:
    """Centres ``(x, y)`` of the region's one-degree cells that lie on land."""
    columns, rows = (int(region[f"{c}_max"] - region[f"{c}_min"]) for c in ("lon", "lat"))
    cells = spark.range(columns * rows).select(
        F.pmod("id", F.lit(columns)).alias("gx"), F.floor(F.col("id") / columns).alias("gy"),
        F.lit(None).cast("int").alias("code"), F.lit(1.0).alias("resolution"))
    centred = cells.withColumns({"x": F.col("gx") + region["lon_min"] + 0.5, "y": F.col("gy") + region["lat_min"] + 0.5})
    return land_mask(centred, rings).select("x", "y")


def nearest_core_maps(maps: DataFrame, cells: DataFrame, reach_km: float = 500.0) -> DataFrame:
    """The nearest core of each slice for every cell, if one lies within ``reach_km``.

    ``maps`` holds ``(centre, id_entity, longitude, latitude, predicted_biome)``.
    Distances are compared in metres; ties go to the smaller ``id_entity``.
    """
    cores = materialize(maps.where("longitude is not null and latitude is not null")
                            .select("centre", "id_entity", "longitude", "latitude", "predicted_biome",
                                    F.floor("longitude").alias("sx"), F.floor("latitude").alias("sy")))
    rows = int((reach_km + SQUARE_RADIUS) // KM_PER_DEGREE) + 1
    squares = (cores.select("centre", "sx", "sy").distinct()
                    .withColumn("row", F.explode(F.sequence(F.col("sy") - rows, F.col("sy") + rows))))
    middle = great_circle_km(F.col("x"), F.col("y"), F.col("sx") + 0.5, F.col("sy") + 0.5)
    near = (cells.withColumn("row", F.floor("y")).join(squares, "row").withColumn("_d", middle)
                 .where(F.col("_d") <= reach_km + SQUARE_RADIUS)
                 .groupBy("centre", "x", "y").agg(F.min("_d").alias("_least"), F.collect_list(F.struct("sx", "sy", "_d")).alias("squares")))
    # The nearest square's cores are at most one radius beyond its centre, others at least one before theirs.
    possible = (near.select("centre", "x", "y", "_least", F.inline("squares"))
                    .where(F.col("_d") <= F.col("_least") + 2 * SQUARE_RADIUS).select("centre", "x", "y", "sx", "sy"))
    distance = great_circle_km(F.col("x"), F.col("y"), F.col("longitude"), F.col("latitude"))
    ranked = F.struct(F.round("distance_km", 3).alias("km"), "id_entity", "predicted_biome", "distance_km")
    return (cores.join(materialize(possible), ["centre", "sx", "sy"]).withColumn("distance_km", distance)
                 .where(F.col("distance_km") <= reach_km)
                 .groupBy("centre", "x", "y").agg(F.min(ranked).alias("_n"))
                 .select("centre", "x", "y", "_n.id_entity", "_n.predicted_biome", "_n.distance_km"))
