"""Removing long byte strings that occur more than once in a corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from biomecast.llm.common import read_table, text_slices
from biomecast.llm.repeats import Units, covered, repeated_windows, window_names, with_key

BYTE_NAMES = np.random.default_rng(9).integers(1, 1 << 63, 256, dtype=np.uint64)


def read_bytes(texts: pa.Array) -> Units:
    """The UTF-8 bytes of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    held = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return Units(BYTE_NAMES[held[starts[0]:starts[-1]]], starts - starts[0])


def byte_anchors(units: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the smallest name of all strings half as long inside it, and whether that one starts it."""
    half = width // 2
    if len(units.names) < width:
        return units.names, np.ones(len(units.names), dtype=bool)
    strings = window_names(units.names, half)
    least, length, wanted = strings, 1, width - half + 1
    while length * 2 <= wanted:
        least, length = np.minimum(least[:-length], least[length:]), length * 2
    rest = wanted - length
    if rest:
        least = np.minimum(least[:-rest], least[rest:])
    return least, strings[:len(least)] == least


def remove_repeated_strings(docs: DataFrame, width: int = 200) -> DataFrame:
    """Drop every byte covered by a ``width``-byte string that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``rest`` (the bytes left) for every row of ``docs``. Strings are judged
    on the input, matches never cross documents, and the same document counts
    as elsewhere. Null texts are empty. Repeated rows remove each other.
    """
    keyed = with_key(docs)
    spans = repeated_windows(keyed, width, read_bytes, lambda u: byte_anchors(u, width), earlier_only=False)

    def left(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                gone = covered(len(data), found.as_py(), width)
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum())
                out.append((len(data), int(gone.sum()), runs, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "rest"])

    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        left, "doc_id long, n_bytes long, n_removed long, n_spans long, rest binary")


def strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated 200-byte strings are gone, as a digest."""
    left = remove_repeated_strings(read_table(spark, folder, "documents"))
    return left.selectExpr("doc_id", "n_bytes", "n_removed", "n_spans", "sha2(rest, 256) AS kept_sha256")
