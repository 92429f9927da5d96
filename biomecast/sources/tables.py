"""Declared schemas of the input tables and readers that enforce them.

Every reader takes the folder that holds the tables; nothing here names a
particular data set. Parquet is read with an explicit schema so that column
pruning and filter pushdown reach the scan and a drifted file fails early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "modern_meta": _schema(
        ("id_sample", L), ("id_site", L), ("id_entity", L), ("latitude", D), ("longitude", D),
        ("id_biome", I), ("pnv", S), ("mi", D), ("map", D), ("elevation", D), ("sample_type", S)),
    "fossil_entities": _schema(
        ("id_entity", L), ("entity_name", S), ("site_name", S), ("latitude", D), ("longitude", D),
        ("elevation", D), ("entity_type", S)),
    "fossil_samples": _schema(
        ("id_sample", L), ("id_entity", L), ("depth_cm", D), ("age", S), ("thickness_cm", D)),
    "fossil_counts": _schema(("id_sample", L), ("taxon", S), ("count", D)),
    "core_dates": _schema(
        ("id_date", L), ("id_entity", L), ("lab_num", S), ("date_type", S), ("depth_cm", S),
        ("age_c14", S), ("age_calib", S), ("error", D), ("material", S),
        ("entered_at", T.TimestampType())),
    "biome_legend": _schema(("code", I), ("label", S)),
    "biome_tiles": _schema(
        ("tile_id", L), ("gx0", L), ("gy0", L), ("x0", D), ("y0", D), ("dx", D), ("dy", D),
        ("width", I), ("cells", T.ArrayType(I))),
    "land_rings": _schema(("polygon_id", I), ("ring_id", I), ("seq", I), ("x", D), ("y", D)),
}

# The wide modern count table has an id column followed by one double column per taxon.
COUNTS_ID = "id_sample"
COUNTS_COLUMNS = 171


class SchemaMismatch(ValueError):
    """A table on disk does not have the declared columns or types."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the declared tables under its schema."""
    path = table_path(base, name)
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if found[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}")
    return spark.read.schema(declared).parquet(path)


def modern_counts_schema(spark: SparkSession, path: str,
                         expected_columns: int | None = None) -> T.StructType:
    """Check the wide count table's declared layout from the file footer alone.

    The first column is the bigint sample id and every other column is a
    double count per taxon named in lower case. No data rows are read.
    """
    schema = spark.read.parquet(path).schema
    fields = schema.fields
    if not fields or fields[0].name != COUNTS_ID or fields[0].dataType != L:
        raise SchemaMismatch("modern_counts: the first column must be id_sample bigint")
    for f in fields[1:]:
        if f.dataType != D:
            raise SchemaMismatch(f"modern_counts: taxon column {f.name} is "
                                 f"{f.dataType.simpleString()}, declared double")
    if expected_columns is not None and len(fields) != expected_columns:
        raise SchemaMismatch(f"modern_counts: {len(fields)} columns, declared {expected_columns}")
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in fields])


def read_modern_counts(spark: SparkSession, base: str,
                       expected_columns: int | None = None) -> DataFrame:
    """Read the wide modern count table after checking its declared schema."""
    path = table_path(base, "modern_counts")
    schema = modern_counts_schema(spark, path, expected_columns)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """Lazy access to the input tables kept in one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        if name == "modern_counts":
            return read_modern_counts(self.spark, self.base, COUNTS_COLUMNS)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return table_path(self.base, name)

    def stream_path(self, name: str) -> str:
        """A glob naming the table that a file stream can watch.

        The streaming file source needs a folder or a glob; the braces match
        the table whether it is a single file or a folder of part files.
        """
        return f"{self.base}/{{{name}.parquet}}"
