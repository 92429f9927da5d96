"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.session import scratch_path

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def word_table(kept: bytes) -> bytes:
    """For ``bytes.translate``: A-Z in lower case, other ASCII bytes than ``kept`` as blanks.

    Bytes beyond ASCII stay, so ``split`` then gives the words of UTF-8 text.
    """
    return bytes(b + 32 if 65 <= b <= 90 and b + 32 in kept else b if b > 127 or b in kept else 32 for b in range(256))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    This cuts the lineage with files that survive a lost executor, and later
    reads prune columns and push filters down as for any Parquet table.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used`` and all columns of ``docs`` as the struct ``row``, whatever their names.

    Columns added by an operator then clash with none; ``select("row.*")`` unpacks.
    """
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``max_bytes`` of text.

    A single longer text stays whole in a slice of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(lengths, dtype=np.int64) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for lo, hi in zip(edges, edges[1:]):
            yield batch.slice(lo, hi - lo)


def gather_ragged(values: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> np.ndarray:
    """Concatenate the lists ``values[offsets[i]:offsets[i + 1]]`` for each i of ``index``."""
    starts, sizes = offsets[index], offsets[index + 1] - offsets[index]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - (ends - sizes), sizes)]
