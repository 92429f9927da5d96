"""Exact top-k search by inner product with two cover trees.

Vectors and queries are cut into blocks, and each pair of blocks is searched by
one task. It arranges both sides in cover trees, whose nodes know a centre and
a radius that covers everything below. A pair of nodes is skipped when even its
best possible inner product is below the worst k-th score of its queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored

NONE = np.iinfo(np.int64).min


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int, shrink: float = 0.7, most: int = 32) -> Node:
    """A tree over ``points[rows]``: a node's children cover its points within ``shrink`` times its radius.

    Centres of siblings lie further apart than that. Where ``most`` children do
    not cover all points, each point left joins the child with the nearest
    centre, whose radius grows to hold it.
    """
    centre = points[rows[0]]
    away = np.sqrt(((points[rows] - centre) ** 2).sum(axis=1))
    node = Node(rows, centre, float(away.max()))
    if len(rows) <= leaf or node.radius == 0:
        return node
    left, groups = rows, []
    nearest, child = np.full(len(rows), np.inf), np.zeros(len(rows), dtype=np.int64)
    while len(left) and len(groups) < most:
        away = ((points[left] - points[left[0]]) ** 2).sum(axis=1)
        near = away <= (shrink * node.radius) ** 2
        child = np.where(away < nearest, len(groups), child)[~near]
        nearest = np.minimum(away, nearest)[~near]
        groups.append(left[near])
        left = left[~near]
    node.children = [cover_tree(points, np.append(g, left[child == i]), leaf, shrink, most) for i, g in enumerate(groups)]
    return node


def search_block(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` best (score, smaller id first) of ``data`` for each query, as packed integers, ``NONE`` if fewer.

    ``ids`` ascend. A packed value is score * len(ids) + (len(ids) - 1 - row), so that its order is the
    order of the answers.
    """
    n = len(ids)
    best = np.full((len(queries), k), NONE)
    stack = [(np.inf, cover_tree(queries, np.arange(len(queries)), 64), cover_tree(data, np.arange(n), 256))]

    def limit(q: Node, d: Node) -> float:
        most = (q.centre @ d.centre + np.linalg.norm(q.centre) * d.radius + np.linalg.norm(d.centre) * q.radius
                + q.radius * d.radius)
        return float(most + 1e-6 * (1 + abs(most)))

    while stack:
        most, q, d = stack.pop()
        worst = best[q.rows, 0].min()
        if worst != NONE and most < worst // n:
            continue
        if q.children or d.children:
            pairs = [(a, b) for a in q.children or [q] for b in d.children or [d]]
            stack.extend(sorted(((limit(a, b), a, b) for a, b in pairs), key=lambda x: x[0]))
            continue
        for at in range(0, len(d.rows), 4096):
            rows = d.rows[at:at + 4096]
            packed = (queries[q.rows] @ data[rows].T).astype(np.int64) * n + (n - 1 - rows)
            packed[ids[rows] == query_ids[q.rows][:, None]] = NONE
            both = np.concatenate([best[q.rows], packed], axis=1)
            top = np.partition(both, both.shape[1] - k, axis=1)[:, -k:]
            top.sort(axis=1)
            best[q.rows] = top
    return best


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Lists as rows of a matrix; shorter ones are filled up with zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, data_block: int = 8192,
                query_block: int = 2048) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` largest inner products.

    Both tables hold ``vec_id`` and ``vector`` (an array of whole numbers below
    2**40 in every inner product). A query never finds its own id; ties go to
    the smaller id. Rows with a null id or vector take no part, repeated rows
    are found once each, and an empty table has no answers.
    """
    present = "vec_id is not null and vector is not null"
    vectors, queries = vectors.where(present), queries.where(present)
    n_data = -(-vectors.count() // data_block) or 1
    n_query = -(-queries.count() // query_block) or 1

    def block(salt: int, n: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(salt), "vec_id"), F.lit(n)).cast("int")

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    data = vectors.select("vec_id", "vector", block(1, n_data).alias("d"), everywhere(n_query).alias("q"))
    asked = queries.select("vec_id", "vector", block(2, n_query).alias("q"), everywhere(n_data).alias("d"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], pa.int64())] * 3, names=names)
        right = right.sort_by("vec_id")
        data, wanted = matrix(right["vector"]), matrix(left["vector"])
        width = max(data.shape[1], wanted.shape[1])
        data, wanted = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (data, wanted))
        ids, query_ids = right["vec_id"].to_numpy(), left["vec_id"].to_numpy()
        best = search_block(wanted, query_ids, data, ids, k)
        row, column = np.nonzero(best != NONE)
        packed = best[row, column]
        return pa.table([query_ids[row], ids[len(ids) - 1 - packed % len(ids)], packed // len(ids)], names=names)

    found = (asked.groupBy("d", "q").cogroup(data.groupBy("d", "q"))
                  .applyInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every twentieth one, on components rounded down to 1/64."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = stored(read_table(spark, folder, "embeddings").where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")), "vectors")
    return exact_top_k(vectors, vectors.where("vec_id % 20 = 0"), 20)
