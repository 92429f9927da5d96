"""Maps of past biomes as GeoJSON, one folder per time slice.

A slice's land outlines and cores become features, which are gathered in
blocks of bounded number. Each block is one file and a complete map layer by
itself; a slice with few enough features is a single file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.constants import BIOME_COLOURS
from biomecast.plans.fossil import slice_label

PROPERTIES = "struct<label:string,id_entity:bigint,predicted_biome:string,colour:string>"
FEATURE = f"struct<type:string,geometry:struct<type:string,coordinates:variant>,properties:{PROPERTIES}>"
MAP = f"type string, name string, features array<{FEATURE}>"


def outlines(rings: DataFrame) -> DataFrame:
    """One ``polygon`` per land polygon: closed rings of (x, y), the outer ring first."""
    vertices = F.array_sort(F.collect_list(F.struct("seq", F.array("x", "y").alias("at"))))
    closed = rings.groupBy("polygon_id", "ring_id").agg(vertices["at"].alias("ring")).withColumn(
        "ring", F.concat("ring", F.slice("ring", 1, 1)))
    return closed.groupBy("polygon_id").agg(F.array_sort(F.collect_list(F.struct("ring_id", "ring")))["ring"].alias("polygon"))


def feature(kind: str, coordinates: Column, **properties: Column) -> Column:
    given = [properties.get(p, F.lit(None)) for p in ("label", "id_entity", "predicted_biome", "colour")]
    return F.struct(F.lit("Feature").alias("type"),
                    F.struct(F.lit(kind).alias("type"), F.to_variant_object(coordinates).alias("coordinates")).alias("geometry"),
                    F.struct(*given).cast(PROPERTIES).alias("properties")).alias("feature")


def slice_features(maps: DataFrame, rings: DataFrame) -> DataFrame:
    """``(centre, feature)`` rows: every core of each slice, and the land outlines once per slice."""
    colour = F.element_at(F.create_map(*[F.lit(x) for pair in BIOME_COLOURS.items() for x in pair]), F.col("predicted_biome"))
    points = maps.select("centre", feature("Point", F.array("longitude", "latitude"), label=slice_label(), id_entity=F.col("id_entity"),
                                           predicted_biome=F.col("predicted_biome"), colour=colour))
    # One row per time slice, at most as many as the fixed list of centres.
    centres = [r["centre"] for r in maps.select("centre").distinct().collect()]
    land = outlines(rings).select(F.explode(F.array(*[F.lit(c) for c in centres]).cast("array<double>")).alias("centre"), "polygon")
    return points.unionByName(land.select("centre", feature("Polygon", F.col("polygon"), label=slice_label())))


def write_slice_maps(maps: DataFrame, rings: DataFrame, path: str, block: int = 20_000) -> None:
    """Write each slice of ``maps`` under ``<path>/centre=<centre>/`` as GeoJSON feature collections.

    ``maps`` holds ``centre``, ``id_entity``, ``longitude``, ``latitude`` and
    ``predicted_biome``. No file holds more than about ``block`` features.
    """
    sizes = maps.groupBy("centre").agg(F.ceil((F.count(F.lit(1)) / block)).cast("int").alias("blocks"))
    dealt = slice_features(maps, rings).join(F.broadcast(sizes), "centre").withColumn(
        "block", F.pmod(F.xxhash64(F.coalesce("feature.properties.id_entity", F.lit(0))), F.col("blocks")))
    collections = (dealt.groupBy("centre", "block").agg(F.collect_list("feature").alias("features"))
                        .select("centre", F.lit("FeatureCollection").alias("type"), slice_label().alias("name"), "features"))
    (collections.write.mode("overwrite").option("maxRecordsPerFile", 1).partitionBy("centre").json(path))


def read_slice_points(spark: SparkSession, path: str) -> DataFrame:
    """The cores of all written maps."""
    features = spark.read.schema(f"{MAP}, centre double").json(path).select("centre", F.inline("features"))
    at = F.col("geometry.coordinates").cast("array<double>")
    return (features.where("geometry.type = 'Point'")
                    .select("centre", "properties.label", "properties.id_entity", at[0].alias("longitude"), at[1].alias("latitude"),
                            "properties.predicted_biome", "properties.colour"))
