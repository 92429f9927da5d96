"""Removing word passages that an earlier document already holds.

Recompression names what repeats: runs of one token get a name, then pairs of
neighbouring symbols, round after round. Which symbols pair up depends on
their names alone, so equal passages get equal symbols in their interior, on
every executor and without a shared dictionary. The longest symbol that lies
well inside a window of words is its anchor; a shared anchor reveals a possible
repeat, and the windows around it verify it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from biomecast.llm.common import read_table, text_slices
from biomecast.llm.repeats import Units, covered, mix, repeated_windows, window_names, with_key

ROUNDS = 3


def read_words(texts: pa.Array) -> Units:
    """Words of each text, split at ASCII white space."""
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    real = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    coded = flat.dictionary_encode()
    names = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    before = np.concatenate([[0], np.cumsum(real)])
    return Units(names.astype(np.uint64)[coded.indices.to_numpy()[real]],
                 before[words.offsets.to_numpy() - words.offsets[0].as_py()])


def word_anchors(units: Units, width: int) -> tuple[np.ndarray, np.ndarray]:
    """For each window, the name of its longest inner symbol (the smallest name of equally long ones), and where it ends.

    A symbol counts only for windows that hold all words its name depends on,
    so equal windows always agree. A window without any is its own anchor.
    """
    n = len(units.names)
    text = np.repeat(np.arange(len(units.starts) - 1), np.diff(units.starts))
    best = np.full(n, np.iinfo(np.uint64).max)
    ranks, ends_at = [], []
    # Runs: a symbol covers words first..last, and depends on words low..high.
    new = np.ones(n, dtype=bool)
    new[1:] = (units.names[1:] != units.names[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], n) - 1
    symbol = np.where(last > first, mix(units.names[first], last - first, 3), units.names[first])
    low, high = first - 1, last + 1
    for level in range(ROUNDS):
        side = (mix(symbol, level, 5) >> np.uint64(40)) & np.uint64(1)
        same = text[first[1:]] == text[first[:-1]]
        pair = np.zeros(len(symbol), dtype=bool)
        pair[:-1] = (side[:-1] == 0) & (side[1:] == 1) & same
        taken = np.zeros(len(symbol), dtype=bool)
        taken[1:] = pair[:-1]
        # What a symbol depends on grows: by its partner, or by the neighbour that is none.
        towards_next = side == 0
        next_low, next_high = np.append(low[1:], 0), np.append(high[1:], 0)
        before_low, before_high = np.insert(low[:-1], 0, 0), np.insert(high[:-1], 0, 0)
        ends = ~np.append(same, False)
        begins = ~np.insert(same, 0, False)
        new_low = np.where(towards_next, np.where(ends, low, np.minimum(low, next_low)),
                           np.where(begins, -n - width, np.minimum(low, before_low)))
        new_high = np.where(towards_next, np.where(ends, 2 * n + width, np.maximum(high, next_high)),
                            np.where(begins, high, np.maximum(high, before_high)))
        symbol = np.where(pair, mix(symbol, np.append(symbol[1:], np.uint64(0)), 7), symbol)
        last = np.where(pair, np.append(last[1:], 0), last)
        kept = ~taken
        paired = pair[kept]
        symbol, first, last, low, high = symbol[kept], first[kept], last[kept], new_low[kept], new_high[kept]
        # Longer symbols have smaller ranks.
        rank = (symbol[paired] >> np.uint64(4)) | (
            (15 - np.minimum(last - first + 1, 15)[paired]).astype(np.uint64) << np.uint64(60))
        a, lo, hi = first[paired], low[paired], high[paired]
        for back in range(width):
            fits = (a - back <= lo) & (hi < a - back + width) & (a >= back)
            at = a[fits] - back
            best[at] = np.minimum(best[at], rank[fits])
        until = np.minimum(a, lo)
        ranks.append(rank[until >= 0])
        ends_at.append(until[until >= 0])
    own = window_names(units.names, width) if n >= width else units.names[:0]
    lonely = best[:len(own)] == np.iinfo(np.uint64).max
    best[:len(own)][lonely] = own[lonely]
    leaves = np.zeros(n, dtype=bool)
    for rank, until in zip(ranks, ends_at):
        leaves[until[best[until] == rank]] = True
    leaves[:len(own)] |= lonely
    return best, leaves


def remove_repeated_passages(docs: DataFrame, words: int = 13) -> DataFrame:
    """Drop every word in a ``words``-word window that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the words left,
    joined by single spaces) for every row of ``docs``. Windows are judged on
    the input, not on what is left. Null and empty texts have no words, rows
    with equal ids do not count as earlier than each other, and null ids
    neither remove nor lose anything. Other columns are ignored.
    """
    keyed = with_key(docs)
    spans = repeated_windows(keyed, words, read_words, lambda u: word_anchors(u, words), earlier_only=True)

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            out = []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                listed = text.as_buffer().to_pybytes().split()
                gone = covered(len(listed), found.as_py(), words)
                kept = [w for w, g in zip(listed, gone.tolist()) if not g] if found.is_valid else listed
                out.append((len(listed), int(gone.sum()), b" ".join(kept).decode()))
            n_words, n_removed, left = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(left, pa.string())], names=["doc_id", "n_words", "n_removed", "text"])

    return keyed.join(spans, "key", "left").select("doc_id", "text", "spans").mapInArrow(
        rest, "doc_id long, n_words long, n_removed long, text string")


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once repeated 13-word passages are gone, as a digest."""
    left = remove_repeated_passages(read_table(spark, folder, "documents"))
    return left.selectExpr("doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256")
