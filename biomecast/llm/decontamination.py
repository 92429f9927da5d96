"""Finding benchmark passages in training documents, also with some words replaced.

Spaced seeds: fixed masks pick some of the words that follow each other and
ignore the rest, so a hash still matches when an ignored word was replaced.
The hashes of all documents are joined with those of the benchmark, and around
each hit the texts are compared word by word. Everything runs as DataFrame
functions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored


class Mask(NamedTuple):
    """Positions of the compared words, for items of ``least`` to ``most`` words."""

    at: tuple[int, ...]
    least: int
    most: int


# However a fifth of the words are replaced, in a window of fifteen or in a shorter item,
# one of the masks for the item's length still finds all its words unchanged somewhere.
MASKS = (Mask((0, 2, 3, 4, 5), 12, 1 << 30), Mask((0, 2, 3, 6, 7), 12, 1 << 30),
         Mask((0, 1, 2), 3, 11), Mask((0, 1, 3), 4, 11))


def words(text: Column) -> Column:
    """Runs of letters and digits in lower case."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    The optimiser may copy a column's expression into a lambda that reads it,
    where it would run again for every element; a lambda's own variable is safe.
    """
    return F.element_at(F.transform(F.array(value), use), 1)


def seeds(hashes: Column, masks: Sequence[Mask]) -> Column:
    """One hash for each mask at each word, all of the first mask's first; null where a mask reaches beyond the text."""
    def one(h: Column, number: int, mask: Sequence[int]) -> Column:
        return F.transform(h, lambda w, i: F.when(F.get(h, i + mask[-1]).isNotNull(), F.xxhash64(
            F.lit(number), w, *[F.get(h, i + o) for o in mask[1:]])))
    return bound(hashes, lambda h: F.concat(*[one(h, k, m.at) for k, m in enumerate(masks)]))


def seed_rows(rows: DataFrame, key: str, masks: Sequence[Mask], by_length: bool = False) -> DataFrame:
    """``key``, ``at`` (the word where the seed starts) and ``seed``; with ``by_length`` only of masks for the text's length."""
    hashes = F.transform(words(F.col("text")), lambda w: F.xxhash64(w))
    listed = rows.select(key, seeds(hashes, masks).alias("_seeds"))
    counted = listed.select(key, (F.size("_seeds") / len(masks)).cast("int").alias("_n"), "_seeds")
    # The outer form keeps the optimiser from testing for empty arrays first, which would compute them twice.
    listed = counted.select(key, "_n", F.posexplode_outer("_seeds").alias("_pos", "seed")).where("seed is not null")
    if by_length:
        number = F.floor(F.col("_pos") / F.col("_n"))
        listed = listed.where(F.greatest(F.lit(False), *[
            (number == k) & F.col("_n").between(m.least, m.most) for k, m in enumerate(masks)]))
    return (listed.select(key, (F.col("_pos") % F.col("_n")).alias("at"), "seed"))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 15, similarity: float = 0.8,
                 masks: Sequence[Mask] = MASKS, broadcast_rows: int = 2_000_000) -> DataFrame:
    """Pairs ``doc_id``, ``item_id`` that share a passage, with ``matching`` words and the passage's ``words``.

    A pair counts when, laid over each other without gaps, some ``window``
    consecutive words (or all, for a shorter item) agree in at least the share
    ``similarity``. Null and empty texts match nothing, nor do items with fewer
    words than any mask is for (three). Masks for lengths that no item has are left out. Repeated rows of either table give one pair.
    Documents with a null id give no pairs, as nothing could refer to them. Empty tables give none either.
    Whole texts are searched, whatever their length.
    The benchmark's hashes are broadcast while there are at most
    ``broadcast_rows``; beyond that the join shuffles both sides.
    """
    docs = docs.select("doc_id", "text")
    items = benchmark.select("item_id", "text").where("text is not null")
    length = F.size(words(F.col("text")))
    has = items.agg(*[F.max(length.between(m.least, m.most)) for m in masks]).first()
    masks = [m for m, found in zip(masks, has) if found] or masks
    wanted = stored(seed_rows(items, "item_id", masks, by_length=True).select("item_id", F.col("at").alias("item_at"), "seed")
                    .distinct(), "benchmark-seeds")
    side = F.broadcast(wanted) if wanted.count() <= broadcast_rows else wanted
    hits = stored(seed_rows(docs, "doc_id", masks).join(side, "seed")
                  .select("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct(), "seed-hits")

    def agreement(doc_words: Column, item_words: Column) -> Column:
        """1 or 0 for each word of the item, as the document has the same word there."""
        return F.transform(item_words, lambda w, i: F.coalesce(
            (F.get(doc_words, i + F.col("shift")) == w).cast("int"), F.lit(0)))

    def most(agree: Column) -> Column:
        """(words of the window, the most that agree in any window)."""
        width = F.least(F.size(agree), F.lit(window))
        return F.struct(width.alias("words"), F.array_max(F.transform(
            F.sequence(F.lit(1), F.size(agree) - width + 1),
            lambda k: F.aggregate(F.slice(agree, k, width), F.lit(0), lambda a, b: a + b))).alias("matching"))

    best = bound(bound(words(F.col("text")), lambda d: agreement(d, words(F.col("item_text")))), most)
    compared = (docs.join(hits, "doc_id").join(items.withColumnRenamed("text", "item_text"), "item_id")
                .select("doc_id", "item_id", best.alias("best")).select("doc_id", "item_id", "best.*"))
    return (compared.where(F.col("matching") >= F.col("words") * similarity)
                    .groupBy("doc_id", "item_id").agg(F.max("matching").alias("matching"), F.max("words").alias("words")))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """All passages of ``benchmark`` found in ``documents``."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
