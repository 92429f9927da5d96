"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after the other. Each later model also sees
the probabilities of the earlier categories; while it is trained, these come
from models that did not see the document (out-of-fold predictions), as they
will for new documents.

Texts are read in Arrow batches, where every distinct token is analysed once.
The models are fitted on a bounded sample of labelled documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import gather_ragged, read_table, stored, text_slices

PARTS = re.compile(r"[^\W\d_]+|[^\w\s]+")
STEMS = (5, 7)


def token_terms(token: str) -> list[str]:
    """The words and symbol runs of a lower-case token, and the words' first letters (marked ``~``)."""
    parts = PARTS.findall(token)
    return parts + [f"~{p[:n]}" for p in parts for n in STEMS if len(p) >= n]


def term_counts(texts: pa.Array, number: dict[str, int], grow: bool = False) -> tuple[np.ndarray, ...]:
    """How often each numbered term occurs in each text: arrays (text, term, count).

    With ``grow`` unknown terms get new numbers; otherwise they are skipped.
    """
    words = pc.ascii_split_whitespace(pc.utf8_lower(pc.fill_null(texts, "")))
    coded = words.flatten().dictionary_encode()
    index = coded.indices.to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(texts)), np.diff(words.offsets.to_numpy()))
    if grow:
        found = [[number.setdefault(t, len(number)) for t in token_terms(w)] for w in coded.dictionary.to_pylist()]
    else:
        found = [[number[t] for t in token_terms(w) if t in number] for w in coded.dictionary.to_pylist()]
    sizes = np.array([len(x) for x in found], dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    flat = np.fromiter((t for x in found for t in x), dtype=np.int64, count=int(offsets[-1]))
    some = sizes[index] > 0
    row, index = row[some], index[some]
    pairs, count = np.unique(np.repeat(row, sizes[index]) * max(1, len(number)) + gather_ragged(flat, offsets, index),
                             return_counts=True)
    return pairs // max(1, len(number)), pairs % max(1, len(number)), count


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 2.0, steps: int = 10) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last weight is the intercept."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.clip(y.mean(), 1e-6, 1 - 1e-6) if len(y) else 1e-6
    w = np.zeros(x.shape[1])
    w[-1] = np.log(share / (1 - share))
    if len(y) and 0 < y.sum() < len(y):
        penalty = np.full(len(w), ridge)
        penalty[-1] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = x.T @ (p - y) + penalty * w
            w = w - np.linalg.solve((x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty), slope)
    return w


def probabilities(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w[:-1] + w[-1], -30, 30)))


@dataclass
class ToxicityChain:
    """A fitted chain over ``vocabulary``, with the weights of each category's model in order."""

    vocabulary: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fit(cls, docs: DataFrame, labels: DataFrame, categories: list[str], max_training_rows: int = 12_000,
            terms_per_category: int = 250, folds: int = 3) -> ToxicityChain:
        """Fit on at most ``max_training_rows`` labelled documents, picked by a hash of their id.

        ``labels`` has ``doc_id`` and a 0/1 column per category. Rows with a null
        label or text are left out. A category without both labels in the sample is
        predicted at the share it has there (about 0 without any row).
        """
        known = labels.select("doc_id", *[F.col(c).cast("double") for c in categories]).dropna().dropDuplicates(["doc_id"])
        # A bounded number of ids and labels, small enough to be broadcast.
        picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
        rows = stored(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(picked), "doc_id")
                          .select("doc_id", "text", *categories), "toxicity-sample")
        chain = cls(telling_terms(rows, categories, terms_per_category))

        # The sample is bounded, and so is the matrix of its telling terms.
        data = rows.select("doc_id", *categories, _counted(chain.vocabulary)("text").alias("terms")).toPandas()
        data = data.sort_values("doc_id", ignore_index=True)
        x = np.zeros((len(data), len(chain.vocabulary)))
        for i, found in enumerate(data["terms"]):
            if len(found):
                x[i, np.asarray(found[0::2], dtype=int)] = np.log1p(np.asarray(found[1::2], dtype=float))
        fold = np.random.default_rng(1).permutation(len(data)) % folds
        for category in categories:
            y = data[category].to_numpy(dtype=float)
            chain.weights[category] = fit_logistic(x, y)
            unseen = np.zeros(len(y))
            for k in range(folds):
                unseen[fold == k] = probabilities(x[fold == k], fit_logistic(x[fold != k], y[fold != k]))
            x = np.hstack([x, unseen[:, None]])
        return chain

    def score(self, docs: DataFrame) -> DataFrame:
        """The columns of ``docs`` and ``p_<category>`` for each; a null text is scored as an empty one."""
        number = {t: i for i, t in enumerate(self.vocabulary)}
        weights, names = list(self.weights.values()), [f"p_{c}" for c in self.weights]
        n_terms = len(number)

        @F.arrow_udf(", ".join(f"{n} double" for n in names).join(["struct<", ">"]).replace(" double", ": double"))
        def chain(texts: pa.Array) -> pa.Array:
            parts = []
            for piece in text_slices(iter([pa.RecordBatch.from_arrays([texts], ["text"])]), "text"):
                row, term, count = term_counts(piece.column("text"), number)
                earlier: list[np.ndarray] = []
                for w in weights:
                    at = np.bincount(row, w[term] * np.log1p(count), minlength=len(piece)) + w[-1]
                    for v, p in zip(w[n_terms:-1], earlier):
                        at = at + v * p
                    earlier.append(1 / (1 + np.exp(-np.clip(at, -30, 30))))
                parts.append(earlier)
            whole = [np.concatenate([p[i] for p in parts]) if parts else np.zeros(0) for i in range(len(names))]
            return pa.StructArray.from_arrays([pa.array(c, pa.float64()) for c in whole], names)

        kept = docs.columns
        both = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), chain("text").alias("p"))
        return both.select("row.*", "p.*")


def _counted(vocabulary: list[str]):
    """A column function: the known terms of a text as an array (term, count, term, count, ...)."""
    number = {t: i for i, t in enumerate(vocabulary)}

    @F.arrow_udf("array<int>")
    def counted(texts: pa.Array) -> pa.Array:
        row, term, count = term_counts(texts, number)
        offsets = np.concatenate([[0], 2 * np.cumsum(np.bincount(row, minlength=len(texts)))])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.stack([term, count], 1).ravel(), pa.int32()))
    return counted


def telling_terms(rows: DataFrame, labels: list[str], size: int) -> list[str]:
    """The ``size`` terms most strongly tied to each label, by chi-square over documents."""
    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            number: dict[str, int] = {}
            row, term, _ = term_counts(batch.column("text"), number, grow=True)
            sums = [np.bincount(term, batch.column(c).to_numpy()[row], minlength=len(number)) for c in labels]
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(number), pa.string()), pa.array(np.bincount(term, minlength=len(number)).astype(float)),
                 *map(pa.array, sums)], names=["term", "n", *labels])

    total = rows.agg(F.count(F.lit(1)), *[F.sum(c) for c in labels]).first()
    if not total[0]:
        return []
    seen = (rows.select("text", *labels).mapInArrow(presence, "term string, n double, " + ", ".join(f"{c} double" for c in labels))
                .groupBy("term").agg(F.sum("n").alias("n"), *[F.sum(c).alias(c) for c in labels])
                .where(F.col("n") >= max(3, total[0] // 1000)))
    seen = stored(seen, "toxicity-terms")
    picked: set[str] = set()
    for i, label in enumerate(labels):
        expected = F.col("n") * max(total[i + 1] / total[0], 1e-9)
        strength = (F.col(label) - expected) ** 2 / expected
        picked.update(r[0] for r in seen.orderBy(strength.desc(), "term").limit(size).select("term").collect())
    return sorted(picked)


def fitted_chain(spark: SparkSession, folder: str, docs: DataFrame) -> ToxicityChain:
    """Low quality first, then toxicity, from the labelled documents of ``folder``."""
    labels = read_table(spark, folder, "labels").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    return ToxicityChain.fit(docs, labels, ["low_quality", "toxic"])


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's category probabilities, and whether it counts as toxic (half or more)."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return fitted_chain(spark, folder, docs).score(docs).select(
        "doc_id", "p_low_quality", "p_toxic", (F.col("p_toxic") >= 0.5).alias("is_toxic"))
