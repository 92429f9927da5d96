"""Importance resampling of documents towards a target text distribution.

Single words and pairs of neighbouring words are hashed into buckets by CRC-32.
A document whose buckets are common in the target texts, measured against the
corpus itself, weighs more, and documents are drawn at random by these weights.

Few words and pairs make up most of a text. The CRC states of frequent words
and the buckets of frequent pairs are therefore computed once and broadcast;
rarer features are hashed where they turn up. Both ways give the same buckets,
so what counts as frequent only changes the speed.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored, text_slices, word_table
from biomecast.operators.ranking import bucketed_row_number

# Words are runs of ASCII digits, ASCII letters and all characters beyond ASCII.
WORDS = word_table(b"0123456789abcdefghijklmnopqrstuvwxyz")


class WordStates(dict):
    """CRC-32 of each frequent word; other words are hashed on demand and not kept."""

    def __missing__(self, word: bytes) -> int:
        return crc32(word)


class PairBuckets(dict):
    """Bucket of each frequent word pair; the CRC of another pair goes on from its first word's state."""

    def __init__(self, known: dict, states: WordStates, buckets: int):
        super().__init__(known)
        self.states, self.buckets = states, buckets

    def __missing__(self, pair: tuple[bytes, bytes]) -> int:
        return crc32(b" " + pair[1], self.states[pair[0]]) % self.buckets


def frequent_features(docs: DataFrame, sample_docs: int, most: int) -> tuple[dict, list]:
    """CRC states of the ``most`` commonest words, and the ``most`` commonest pairs, of a few documents."""
    ids = docs.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id")).limit(sample_docs)
    words: Counter = Counter()
    pairs: Counter = Counter()
    chosen = docs.join(F.broadcast(ids), "doc_id", "left_semi").limit(sample_docs)
    for row in chosen.select(F.col("text").cast("binary")).toLocalIterator():
        found = bytes(row[0] or b"").translate(WORDS).split()
        words.update(found)
        pairs.update(zip(found, found[1:]))
        if len(pairs) > 20 * most:
            pairs = Counter(dict(pairs.most_common(10 * most)))
    return {w: crc32(w) for w, _ in words.most_common(most)}, [p for p, _ in pairs.most_common(most)]


def feature_buckets(docs: DataFrame, head: Broadcast, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the buckets of all features of each text, two bytes each."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, common_pairs = head.value
        states = WordStates(known)
        pairs = PairBuckets({}, states, buckets)
        pairs.update({p: pairs[p] for p in common_pairs})
        for batch in text_slices(batches, "text"):
            counts, found = [], []
            for text in batch.column("text"):
                words = (text.as_buffer().to_pybytes() if text.is_valid else b"").translate(WORDS).split()
                single = np.fromiter(map(states.__getitem__, words), np.uint32, len(words)) % buckets
                double = np.fromiter(map(pairs.__getitem__, zip(words, words[1:])), np.uint16, max(0, len(words) - 1))
                counts.append(len(words))
                found.append(single.astype("<u2").tobytes() + double.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.binary())],
                                             names=["doc_id", "n_words", "buckets"])
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, n_words long, buckets binary")


def bucket_totals(features: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all texts."""
    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for found in batch.column("buckets"):
                total += np.bincount(np.frombuffer(found.as_buffer(), "<u2"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])
    rows = features.select("buckets").mapInArrow(summed, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = np.zeros(buckets, dtype=np.int64)
    for r in rows.collect():  # one row per bucket at most
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the corpus."""
    n, s_all, t_all = len(corpus), float(corpus.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def mean_gain(found: Column, gains: np.ndarray) -> Column:
    """Mean gain of a document's features, rounded down; 0 without features."""
    @F.arrow_udf("long")
    def mean(column: pa.Array) -> pa.Array:
        lists = [np.frombuffer(b.as_buffer(), "<u2") for b in column]
        return pa.array([int(gains[b].sum()) // len(b) if len(b) else 0 for b in lists], pa.int64())
    return mean(found)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a standard Gumbel variable that depends only on the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             buckets: int = 10_000, sample_docs: int = 2000, head_size: int = 50_000) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``docs`` (``doc_id``, ``text``) are weighted towards the texts of
    ``target``. Of the documents with at least ``min_words`` words, ``percent``
    in a hundred are drawn and ranked from 1 by their score, ties by smaller id
    and null ids first; the others have a null rank. Adding Gumbel noise to the
    weights makes the highest scores a random draw by weight.

    Null and empty texts have no features and weight 0. Repeated rows are
    ranked one by one. An empty ``docs`` gives no rows; with an empty
    ``target``, documents of rare words weigh more. Other columns are ignored.
    Whole texts count, whatever their length. ``sample_docs`` and ``head_size``
    bound the broadcast table of frequent features and change no result.
    """
    spark = docs.sparkSession
    head = spark.sparkContext.broadcast(frequent_features(docs, sample_docs, head_size))
    features = stored(feature_buckets(docs, head, buckets), "feature-buckets")
    wanted = bucket_totals(feature_buckets(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), head, buckets), buckets)
    gains = bucket_gains(bucket_totals(features, buckets), wanted)

    scored = stored(features.select(
        "doc_id", "n_words", (F.octet_length("buckets") / 2).cast("long").alias("n_features"),
        mean_gain(F.col("buckets"), gains).alias("weight")).withColumn("score", F.col("weight") + gumbel_noise(seed)), "scores")
    able = scored.where(F.col("n_words") >= min_words)
    drawn = able.count() * percent // 100
    # Noise spreads the scores, so no score is shared by more than a small part of all documents.
    ranked = bucketed_row_number(able, [], [F.col("score").desc(), F.col("doc_id")], -F.col("score"), "rank")
    columns = ["doc_id", "n_features", "weight", "score"]
    return (ranked.select(*columns, F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))
                  .unionByName(scored.where(F.col("n_words") < min_words).select(*columns, F.lit(None).cast("long").alias("rank"))))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of all ``documents``, drawn towards the word use of the ``benchmark`` texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
