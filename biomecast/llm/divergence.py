"""How far the word use of each source departs from that of its language.

Texts are cut into terms with one translate and one split, and counted per
document. Counts are combined inside each task before they are shuffled, so
a source or term that holds much of the corpus arrives as one row per task.
Shares are whole numbers (parts in 10**9), so results are exact and equal
whatever the order of the rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored, text_slices, word_table

# Terms are runs of ASCII letters and all characters beyond ASCII.
TERMS = word_table(b"abcdefghijklmnopqrstuvwxyz")
GROUP = ["lang", "source"]
COUNTED = "lang string, source string, term string, n long, n_docs long"
CELLS = 1 << 22  # shares that a task compares at once


def term_counts(docs: DataFrame, most_held: int = 400_000) -> DataFrame:
    """Occurrences ``n`` and documents ``n_docs`` of each term in each (lang, source) group.

    A task keeps at most about ``most_held`` sums before it passes them on, so
    a group and term may have several rows.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

        def emptied() -> Iterator[pa.RecordBatch]:
            for (lang, source), (occurrences, documents) in held.items():
                terms = pa.array(occurrences.keys(), pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(terms)), pa.repeat(source, len(terms)), terms,
                     pa.array(occurrences.values(), pa.int64()), pa.array([documents[t] for t in occurrences], pa.int64())],
                    names=["lang", "source", "term", "n", "n_docs"])
            held.clear()

        for batch in text_slices(batches, "text"):
            for lang, source, text in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), batch.column("text")):
                document = Counter(text.as_buffer().to_pybytes().translate(TERMS).split())
                occurrences, documents = held.setdefault((lang, source), (Counter(), Counter()))
                occurrences.update(document)
                documents.update(document.keys())
            if sum(len(occurrences) for occurrences, _ in held.values()) > most_held:
                yield from emptied()
        yield from emptied()

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(counted, COUNTED)


def with_share(df: DataFrame, name: str, n: str, total: str) -> DataFrame:
    """Add 1 + floor(10**9 * (n + 1) / (total + n_terms)), exact for counts of any size."""
    top = f"cast({n} + 1 AS decimal(20,0)) * 1000000000"
    return df.withColumn(name, F.expr(f"1 + ({top}) div cast({total} + n_terms AS decimal(20,0))"))


def pair_sums(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Sum of floor((p - q)**2 / q) over some terms, for every ordered pair of a language's sources.

    ``terms`` holds the shares ``p`` of terms that a source has, ``groups`` the
    ``name`` of every source and its share ``absent`` of a term that it lacks.
    """
    if not len(groups):
        return pa.table({"lang": pa.array([], pa.string()), "source": pa.array([], pa.string()),
                         "item": pa.array([], pa.string()), "value": pa.array([], pa.int64())})
    names = groups["name"].to_pylist()
    place = {s: i for i, s in enumerate(names)}
    absent = groups["absent"].to_numpy()
    row = np.array([place[s] for s in terms["source"].to_pylist()], dtype=np.int64)
    column = terms["term"].combine_chunks().dictionary_encode().indices.to_numpy() if len(terms) else row
    order = np.argsort(column, kind="stable")
    row, column, p = row[order], column[order], terms["p"].to_numpy()[order]
    n_terms = int(column[-1]) + 1 if len(column) else 0
    sums = np.zeros((len(names), len(names)), dtype=np.int64)
    step = max(1, CELLS // len(names))
    for first in range(0, n_terms, step):
        here = slice(*np.searchsorted(column, [first, first + step]))
        shares = np.repeat(absent[:, None], min(step, n_terms - first), axis=1)
        shares[row[here], column[here] - first] = p[here]
        for j, q in enumerate(shares):
            sums[:, j] += ((shares - q) ** 2 // q).sum(axis=1)
    i, j = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(groups["of"][0], len(i)), "source": pa.array(names).take(pa.array(i)),
                     "item": pa.array(names).take(pa.array(j)), "value": sums[i, j]})


def source_divergence(docs: DataFrame, min_docs: int = 3, top: int = 200, block_rows: int = 200_000) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for every (lang, source) group of ``docs``.

    Part ``pair`` compares the group's term shares with those of each other
    source of its language. Part ``term`` lists up to ``top`` terms that the
    group uses more than its language does. Terms in fewer than ``min_docs``
    documents of a language are left out. Ranks start at 1 with the largest
    value; ties go by the item's bytes.

    Null texts, languages and sources count as empty. Repeated rows count each.
    A group without terms still has its pairs, and an empty table gives no rows.
    Whole texts count, whatever their length; other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = stored(term_counts(docs).groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs")), "term-counts")
    vocabulary = stored(counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"), F.sum("n_docs").alias("held"))
                              .where(F.col("held") >= min_docs).drop("held"), "vocabulary")
    kept = stored(counts.drop("n_docs").join(vocabulary, ["lang", "term"]), "kept-terms")

    languages = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("n_terms"), F.sum("n_lang").alias("lang_total"))
    groups = (docs.select(*GROUP).distinct().join(kept.groupBy(*GROUP).agg(F.sum("n").alias("total")), GROUP, "left")
                  .join(languages, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"]))
    groups = stored(groups, "groups")
    shares = with_share(kept.join(groups, GROUP), "p", "n", "total")

    by_value = Window.partitionBy(*GROUP).orderBy(F.col("value").desc(), "item")
    terms = (with_share(shares, "q", "n_lang", "lang_total").where("p > q")
             .select(*GROUP, F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value"))
             .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top))

    blocks = 1 + kept.count() // block_rows
    absent = (with_share(groups.where("n_terms > 0"), "absent", "0", "total").unionByName(
                  groups.where("n_terms = 0").withColumn("absent", F.lit(1).cast("long")))
              .select(F.col("lang").alias("of"), F.col("source").alias("name"), "absent", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))
    dealt = shares.select(*GROUP, "term", "p", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int").alias("block"))
    pairs = (dealt.groupBy("lang", "block").cogroup(absent.groupBy("of", "block"))
                  .applyInArrow(pair_sums, "lang string, source string, item string, value long")
                  .groupBy(*GROUP, "item").agg(F.sum("value").alias("value"))
                  .select(*GROUP, F.lit("pair").alias("part"), "item", "value", F.row_number().over(by_value).alias("rank")))
    return pairs.unionByName(terms)


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of every source of ``documents`` from the others and from its language."""
    return source_divergence(read_table(spark, folder, "documents"))
