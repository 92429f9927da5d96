"""CSV files as they are delivered: quoted line breaks, loose headers and bad lines.

A text field may hold line breaks, so a large file cannot simply be cut at any
line. It is still read by many tasks. A first pass finds for each block of the
file whether it ends inside a quoted field, both for a start inside and outside
of one; from these answers follows how every block really starts. A second pass
then joins lines to records within each block, and the few records that cross a
block's edge are put together afterwards.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biomecast.session import materialize
from biomecast.sources.csv_io import CSV_OPTIONS
from biomecast.sources.tables import SchemaMismatch

OPENING = re.compile(r'(?:^|,)"')
CLOSING = re.compile(r'[^"]*(?:""[^"]*)*"(?!")')
PIECES = "file string, block long, kind string, text string"
PIECES_ARROW = pa.schema([("file", pa.string()), ("block", pa.int64()), ("kind", pa.string()), ("text", pa.string())])


def ends_inside(line: str, inside: bool) -> bool:
    """Whether a quoted field is open after ``line``. Quotes count only where a field starts or ends."""
    if '"' not in line:
        return inside
    at = 0
    while True:
        if inside:
            closing = CLOSING.match(line, at)
            if not closing:
                return True
            at = closing.end()
        opening = OPENING.search(line, at)
        if not opening:
            return False
        at, inside = opening.end(), True


def physical_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines with the ``file`` and the start of the ``block`` they come from, in the file's order within each task."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("text"))


def blocks_starting_inside(lines: DataFrame) -> set[tuple[str, int]]:
    """The blocks whose first line continues a quoted field."""
    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state: dict[tuple[str, int], tuple[bool, bool]] = {}
        for batch in batches:
            for file, block, text in zip(*(c.to_pylist() for c in batch.columns)):
                outside, inside = state.get((file, block), (False, True))
                state[file, block] = ends_inside(text, outside), ends_inside(text, inside)
        yield pa.RecordBatch.from_pylist(
            [{"file": f, "block": b, "outside": o, "inside": i} for (f, b), (o, i) in state.items()],
            schema=pa.schema([("file", pa.string()), ("block", pa.int64()), ("outside", pa.bool_()), ("inside", pa.bool_())]))

    found, last, inside = set(), None, False
    # One small row per block of a file (128 MB by default).
    for r in lines.mapInArrow(ends, "file string, block long, outside boolean, inside boolean").orderBy("file", "block").collect():
        inside = inside and r["file"] == last
        if inside:
            found.add((r["file"], r["block"]))
        last, inside = r["file"], r["inside"] if inside else r["outside"]
    return found


def records(spark: SparkSession, path: str) -> DataFrame:
    """``file``, ``kind`` and ``text`` of every record: 'header' for a file's first, 'cut' for one that never ends, else 'whole'."""
    lines = physical_lines(spark, path)
    inside_from_start = blocks_starting_inside(lines)

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, inside, continued, first = None, [], False, False, False
        out: list[tuple] = []

        def close(kind: str) -> None:
            """Pass on the lines held so far, if any, as one piece."""
            nonlocal held, first
            if held:
                text = "\n".join(held).removesuffix("\r")
                if kind != "whole" or text:
                    out.append((*place, "header" if first and kind == "whole" else kind, text))
                held, first = [], False

        for batch in batches:
            for file, block, text in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != place:
                    close("middle" if continued else "head")
                    place, inside, first = (file, block), (file, block) in inside_from_start, block == 0
                    continued = inside
                held.append(text)
                inside = ends_inside(text, inside)
                if not inside:
                    close("tail" if continued else "whole")
                    continued = False
            yield pa.RecordBatch.from_pylist([dict(zip(PIECES_ARROW.names, r)) for r in out], schema=PIECES_ARROW)
            out.clear()
        close("middle" if continued else "head")
        yield pa.RecordBatch.from_pylist([dict(zip(PIECES_ARROW.names, r)) for r in out], schema=PIECES_ARROW)

    pieces = materialize(lines.mapInArrow(joined, PIECES))
    # At most two pieces per block: the end of one record and the start of another.
    edge = pieces.where(F.col("kind").isin("head", "middle", "tail")).withColumn(
        "at", F.struct("block", (F.col("kind") == "head").alias("later")))
    # A piece belongs to the last record that started before it.
    so_far = Window.partitionBy("file").orderBy("at")
    owner = edge.withColumn("start", F.max(F.when(F.col("kind") == "head", F.col("at"))).over(so_far))
    parts = F.array_sort(F.collect_list(F.struct("at", "text", "kind")))
    crossing = (owner.groupBy("file", "start").agg(parts.alias("parts"))
                     .select("file", F.when(F.array_contains("parts.kind", "tail"), "whole").otherwise("cut").alias("kind"),
                             F.array_join("parts.text", "\n").alias("text")))
    return pieces.where(F.col("kind").isin("whole", "header")).select("file", "kind", "text").unionByName(crossing)



def header_key(name: str) -> str:
    """A header in lower case, with dots and blanks as underscores."""
    return re.sub(r"[\s.]+", "_", name.strip().lower())


def read_delivered(spark: SparkSession, path: str, declared: T.StructType, others: T.DataType | None = None) -> tuple[DataFrame, DataFrame]:
    """The typed rows of the CSV file or folder at ``path``, and the ``text`` of its unreadable records.

    Every file starts with the same header. Its names may come in any order,
    case and with dots or blanks for underscores. Declared columns must all be
    there (else :class:`SchemaMismatch`); further ones are read as ``others``,
    or left out without it. ``NA`` is null. A record with too few or too many
    fields, an unreadable number or a quote that is never closed is set aside.
    """
    found = materialize(records(spark, path))
    headers = {tuple(header_key(n) for n in next(csv.reader([r["text"]], strict=True)))
               for r in found.where("kind = 'header'").select("text").distinct().collect()}
    if len(headers) != 1:
        raise SchemaMismatch(f"{path}: {len(headers)} different headers, one expected")
    names = list(headers.pop())
    types = {f.name: f.dataType for f in declared.fields}
    missing, repeated = types.keys() - set(names), {n for n in names if names.count(n) > 1}
    if missing or repeated:
        raise SchemaMismatch(f"{path}: missing columns {sorted(missing)}, repeated columns {sorted(repeated)}")
    fields = [T.StructField(n, types.get(n, others or T.StringType())) for n in names]
    unread = "unread"
    while unread in names:
        unread += "_"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in [*fields, T.StructField(unread, T.StringType())])
    options = {**CSV_OPTIONS, "header": "false", "emptyValue": "", "multiLine": "true", "mode": "PERMISSIVE", "columnNameOfCorruptRecord": unread}
    parsed = found.where("kind <> 'header'").select("kind", "text", F.from_csv("text", ddl, options).alias("row"))
    bad = (F.col("kind") == "cut") | F.col("row").isNull() | F.col(f"row.{unread}").isNotNull()
    kept = [*types, *[n for n in names if others and n not in types]]
    return parsed.where(~bad).select(*[F.col(f"row.`{n}`").alias(n) for n in kept]), parsed.where(bad).select("text")
