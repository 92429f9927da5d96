"""Finding all windows of a fixed length that occur more than once in a corpus.

A window is ``width`` consecutive units (words, bytes) of one text. Looking up
every window would move several times the corpus over the network, so the
search narrows down in steps:

1. Each window is represented by an anchor, a name that depends on nothing but
   the window's own content. Neighbouring windows mostly share their anchor and
   are handled as one stretch. Only stretches are looked up.
2. All windows of equal stretches repeat.
3. Where an anchor has different stretches, as at the ends of a copied passage,
   the single windows of one stretch of each kind are looked up.

Names are 64-bit hashes of content. Equal stretches are combined before each
shuffle, so a passage shared by very many texts is no bottleneck.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.llm.common import stored, text_slices

SLICE_BYTES = 3 << 20
BUCKET_BYTES = 16 << 20


def mix(a: np.ndarray, b: np.ndarray | int, salt: int = 1) -> np.ndarray:
    """A new name for each pair of names."""
    with np.errstate(over="ignore"):
        x = a * np.uint64(0x9E3779B97F4A7C15 + 2 * salt) + np.asarray(b, dtype=np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)
        x ^= x >> np.uint64(29)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(32)
    return x


def window_names(units: np.ndarray, width: int) -> np.ndarray:
    """The name of each run of ``width`` units, made from names of runs half as long."""
    names, length = units, 1
    while length * 2 <= width:
        names, length = mix(names[:-length], names[length:], length), length * 2
    rest = width - length
    return mix(names[:-rest], names[rest:], width) if rest else names


class Units(NamedTuple):
    """Texts laid end to end: a name for each unit, and where each text starts (with the total at the end)."""

    names: np.ndarray
    starts: np.ndarray


def valid_windows(units: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all windows that lie in one text, and the text of each."""
    text = np.repeat(np.arange(len(units.starts) - 1), np.diff(units.starts))
    at = np.arange(len(text))
    inside = at + width <= units.starts[1:][text]
    return at[inside], text[inside]


def settle(anchor: np.ndarray, content: np.ndarray, doc: np.ndarray, n: np.ndarray,
           earlier_only: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Compare stretches (each standing for ``n``) by anchor and content.

    Returns, for each: whether all its windows repeat for certain; whether it
    stands for its content from now on; whether its anchor has several
    contents; and how many stretches have its content.
    """
    order = np.lexsort((doc, content, anchor))
    a, c, d = anchor[order], content[order], doc[order]
    new_anchor = np.append(True, a[1:] != a[:-1])
    new = new_anchor | np.append(True, c[1:] != c[:-1])
    start, group = np.flatnonzero(new), np.cumsum(new) - 1
    total = np.add.reduceat(n[order], start)[group]
    contents = np.bincount((np.cumsum(new_anchor) - 1)[start])[np.cumsum(new_anchor) - 1]
    stays = d == d[start][group] if earlier_only else new
    out = (~stays if earlier_only else total > 1, stays, contents > 1, total)
    back = np.empty(len(order), dtype=np.int64)
    back[order] = np.arange(len(order))
    return tuple(x[back] for x in out)


FIELDS = {"anchor": pa.int64(), "content": pa.int64(), "key": pa.int64(), "doc_id": pa.int64(),
          "first": pa.int32(), "more": pa.int32(), "n": pa.int32()}


def repeated_windows(docs: DataFrame, width: int, read: Callable[[pa.Array], Units],
                     anchors: Callable[[Units], tuple[np.ndarray, np.ndarray]], earlier_only: bool) -> DataFrame:
    """``key`` and ``spans``: for each text, the starts of its repeated windows as (first, last) pairs.

    ``docs`` has ``key``, ``doc_id`` and ``text``. ``read`` turns texts into
    units. ``anchors`` gives, for every window start, the name of the window's
    anchor and whether the next window lacks that anchor; an anchor must touch
    at most ``width`` windows. With ``earlier_only`` a window counts as repeated if
    it is also found under a smaller ``doc_id`` (null ids take no part),
    otherwise if it is found anywhere else. Texts without repeated windows have
    no row.

    Stretches travel as arrays, one row for each slice of input and bucket of
    anchors. A bucket is compared in memory by a task of its own. There are at
    least as many buckets as shuffle partitions, and one for every
    ``BUCKET_BYTES`` of text, so buckets do not grow with the corpus.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-text_bytes // BUCKET_BYTES))
    docs = docs.where("doc_id is not null") if earlier_only else docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)))

    def packed(columns: dict[str, np.ndarray]) -> pa.RecordBatch:
        """Stretches of a slice as one row of arrays per bucket.

        Copies within the slice are settled here (n = 0), so that even a very
        common anchor has few stretches in its bucket.
        """
        one = np.ones(len(columns["key"]), dtype=np.int64)
        _, stays, _, total = settle(columns["anchor"], columns["content"], columns["doc_id"], one, earlier_only)
        columns["n"] = np.where(stays, one if earlier_only else total, 0)
        bucket = np.where(stays, columns["anchor"], columns["key"]) % buckets
        order = np.argsort(bucket, kind="stable")
        offsets = pa.array(np.searchsorted(bucket[order], np.arange(buckets + 1)), pa.int32())
        return pa.RecordBatch.from_arrays(
            [pa.array(np.arange(buckets), pa.int32()),
             *(pa.ListArray.from_arrays(offsets, pa.array(columns[f][order], t)) for f, t in FIELDS.items())],
            names=["bucket", *FIELDS])

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            units = read(batch.column("text"))
            at, text = valid_windows(units, width)
            if not len(at):
                continue
            (anchor, leaves), name = anchors(units), window_names(units.names, width)[at]
            anchor, leaves = anchor[at], leaves[at]
            # Windows of a stretch share one anchor at one place, so no two of them are equal.
            new = np.ones(len(at), dtype=bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | leaves[:-1] | (text[1:] != text[:-1])
            first = np.flatnonzero(new)
            more = np.append(first[1:], len(at)) - 1 - first
            content = mix(mix(name[first], name[first + more]), more)
            row = text[first]
            columns = {
                "anchor": anchor[first].view(np.int64), "content": content.view(np.int64),
                "key": batch.column("key").to_numpy()[row], "doc_id": batch.column("doc_id").to_numpy()[row],
                "first": at[first] - units.starts[row], "more": more}
            yield packed(columns)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[batch.column(f).flatten().to_numpy() for f in FIELDS] for batch in batches]
        if not sum(len(p[0]) for p in parts):
            return
        c = dict(zip(FIELDS, map(np.concatenate, zip(*parts))))
        settled, rest = c["n"] == 0, np.flatnonzero(c["n"])
        sure, compared = settled.copy(), np.zeros(len(settled), dtype=bool)
        if len(rest):
            found, stays, several, _ = settle(*(c[f][rest] for f in ("anchor", "content", "doc_id", "n")), earlier_only)
            sure[rest], compared[rest] = found, stays & several
        for kept, is_open in ((sure, False), (compared, True)):
            first = c["first"][kept].astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c["key"][kept]), pa.array(first), pa.array(first + c["more"][kept]),
                 pa.array(np.full(len(first), is_open))], names=["key", "first", "last", "open"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", SLICE_BYTES):
            units = read(batch.column("text"))
            name = window_names(units.names, width)
            spans = batch.column("spans")
            text = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy()))
            low, high = (c.to_numpy() for c in spans.flatten().flatten())
            size = high - low + 1
            text = np.repeat(text, size)
            at = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
            none = np.zeros(len(at), dtype=np.int64)
            if len(at):
                yield packed({"anchor": name[units.starts[text] + at].view(np.int64), "content": none,
                              "key": batch.column("key").to_numpy()[text],
                              "doc_id": batch.column("doc_id").to_numpy()[text], "first": at, "more": none})

    def spans(rows: DataFrame) -> DataFrame:
        return rows.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("spans"))

    sent = "bucket int, " + ", ".join(f"{f} array<{'long' if t == pa.int64() else 'int'}>" for f, t in FIELDS.items())

    def looked_up(rows: DataFrame, label: str) -> DataFrame:
        return stored(rows.where(F.size("key") > 0).repartitionById(buckets, "bucket").mapInArrow(
            compare, "key long, first long, last long, open boolean"), label)

    known = looked_up(docs.mapInArrow(stretches, sent), "shared-stretches")
    open_texts = docs.join(spans(known.where("open")), "key").select("key", "doc_id", "text", "spans")
    again = looked_up(open_texts.mapInArrow(single, sent), "shared-windows")
    return spans(known.where("not open").unionByName(again))


def with_key(docs: DataFrame) -> DataFrame:
    """``key``, ``doc_id`` and ``text`` (null as empty); equal rows share their key."""
    text = F.coalesce("text", F.lit(""))
    return docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long"), text.alias("text"))


def covered(n: int, spans: list[dict] | None, width: int) -> np.ndarray:
    """Which of ``n`` units lie in a repeated window."""
    change = np.zeros(n + 1, dtype=np.int64)
    if spans:
        np.add.at(change, [s["first"] for s in spans], 1)
        np.add.at(change, [s["last"] + width for s in spans], -1)
    return np.cumsum(change[:n]) > 0
