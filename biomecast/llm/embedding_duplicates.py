"""Near-duplicate vectors by iterative quantisation and multi-index Hamming tables.

A learned rotation turns every vector into a balanced binary code. The code is
cut into parts, and two vectors are compared in full when one part of their
codes differs in at most one bit.

Dense places, such as thousands of copies of one text, would give a pair for
every two members. They are found on the sample that also fits the rotation.
A vector within half the linking angle of such a place's centre belongs to its
core: all members of a core are linked to each other, so they are counted and
never paired. Vectors near a core are compared with its members block by block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored
from biomecast.llm.components import connected_components
from biomecast.llm.cover_tree import matrix

PARTS = 4
PLACED = "vec_id long, vector array<double>, code long, core int, near array<int>"


@dataclass
class Quantiser:
    """Rotation to binary codes, and the centres of dense places."""

    mean: np.ndarray
    rotation: np.ndarray
    centres: np.ndarray

    def codes(self, unit: np.ndarray) -> np.ndarray:
        ones = (unit - self.mean) @ self.rotation > 0
        packed = np.packbits(np.pad(ones, ((0, 0), (0, 64 - ones.shape[1]))), axis=1, bitorder="little")
        return packed.view("<i8").ravel()


def fit_rotation(unit: np.ndarray, steps: int = 50, seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Mean and rotation whose signs lie closest to the (at most 64) main directions of the sample."""
    mean = unit.mean(axis=0)
    centred = unit - mean
    main = np.linalg.svd(centred.T @ centred)[0][:, :64]
    flat = centred @ main
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(flat.shape[1],) * 2))[0]
    for _ in range(steps):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return mean, main @ turn


def part_masks(bits: int) -> list[list[int]]:
    return [list(range(bits * i // PARTS, bits * (i + 1) // PARTS)) for i in range(PARTS)]


def dense_centres(unit: np.ndarray, codes: np.ndarray, bits: int, angle: float, least: int = 8) -> np.ndarray:
    """Centres of the places where at least ``least`` vectors of the sample share a part of their codes."""
    found: list[tuple[int, np.ndarray]] = []
    for part in part_masks(bits):
        keys = codes & np.int64(signed(part))
        _, cell, size = np.unique(keys, return_inverse=True, return_counts=True)
        order = np.argsort(cell, kind="stable")
        ends = np.cumsum(size)
        found += [(int(size[c]), unit[order[ends[c] - size[c]:ends[c]]].mean(axis=0)) for c in np.flatnonzero(size >= least)]
    centres: list[np.ndarray] = []
    for _, centre in sorted(found, key=lambda f: -f[0]):
        members = unit[unit @ centre >= np.cos(angle / 2) * np.linalg.norm(centre)]
        if len(members) < least:
            continue
        centre = members.mean(axis=0)
        centre /= np.linalg.norm(centre)
        if not centres or (np.array(centres) @ centre).max() < np.cos(angle / 2):
            centres.append(centre)
    return np.array(centres).reshape(-1, unit.shape[1])


def signed(part: list[int]) -> int:
    mask = sum(1 << b for b in part)
    return mask - (1 << 64) if mask >> 63 else mask


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` of length 1, without null, zero and not finite vectors; one row per id."""
    whole = F.coalesce(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    rows = vectors.select("vec_id", F.col("vector").cast("array<double>").alias("vector")).where(F.col("vec_id").isNotNull() & whole)
    # Divided by the largest component first, so that squares neither overflow nor vanish.
    rows = rows.withColumn("most", F.array_max(F.transform("vector", F.abs))).where("most > 0")
    rows = rows.select("vec_id", F.transform("vector", lambda x: x / F.col("most")).alias("vector"))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    return (rows.withColumn("norm", norm).select("vec_id", F.transform("vector", lambda x: x / F.col("norm")).alias("vector"))
                .groupBy("vec_id").agg(F.min("vector").alias("vector")))


def placed(units: DataFrame, quantiser: Quantiser, width: int, angle: float) -> DataFrame:
    """Add each vector's code, its core (or -1) and the other cores that may hold vectors linked to it."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = padded(batch.column("vector"), width)
            codes = quantiser.codes(unit)
            core, near = np.full(len(unit), -1), [[]] * len(unit)
            if len(quantiser.centres):
                cosines = unit @ quantiser.centres.T
                best = cosines.argmax(axis=1)
                core = np.where(cosines.max(axis=1) >= np.cos(angle / 2) + 1e-9, best, -1)
                # Cores look only at those before them, so that two cores meet once.
                earlier = (core[:, None] < 0) | (np.arange(len(quantiser.centres)) < core[:, None])
                near = [np.flatnonzero(r).tolist() for r in (cosines >= np.cos(min(np.pi, 1.5 * angle)) - 1e-9) & earlier]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("vector"), pa.array(codes, pa.int64()), pa.array(core, pa.int32()),
                 pa.array(near, pa.list_(pa.int32()))], names=["vec_id", "vector", "code", "core", "near"])
    return units.mapInArrow(place, PLACED)


def padded(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    found = matrix(vectors if isinstance(vectors, pa.ChunkedArray) else pa.chunked_array([vectors]))
    return np.pad(found, ((0, 0), (0, width - found.shape[1])))


def cosine(width: int) -> Column:
    @F.arrow_udf("double")
    def products(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", padded(a, width), padded(b, width)))
    return products(F.col("vector_a"), F.col("vector_b"))


def code_links(loose: DataFrame, bits: int, width: int, least: float) -> DataFrame:
    """Linked pairs (a, b) of the vectors outside cores, found by parts of their codes."""
    parts = part_masks(bits)

    def keyed(name: str, flips: bool) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"), F.col("code").bitwiseAND(F.lit(signed(part))).bitwiseXOR(F.lit(flip)).alias("key"))
                for i, part in enumerate(parts) for flip in [0] + [signed([b]) for b in part] * flips]
        return (loose.select(F.col("vec_id").alias(name), F.col("code").alias(f"code_{name}"), F.explode(F.array(*keys)).alias("k"))
                     .select(name, f"code_{name}", "k.part", "k.key"))

    # Codes of linked vectors differ in a tenth of their bits on average; a quarter is far beyond that.
    alike = F.bit_count(F.col("code_a").bitwiseXOR(F.col("code_b"))) <= max(2, bits // 4)
    pairs = stored(keyed("a", False).join(keyed("b", True), ["part", "key"]).where(F.col("a") < F.col("b")).where(alike)
                                    .select("a", "b").distinct(), "candidate-pairs")
    a, b = (loose.select(F.col("vec_id").alias(n), F.col("vector").alias(f"vector_{n}")) for n in "ab")
    return pairs.join(a, "a").join(b, "b").where(cosine(width) >= least).select("a", "b")


def core_links(rows: DataFrame, width: int, least: float, block: int) -> DataFrame:
    """Links between cores' members and vectors near them, as ``vec_id``, the number ``n`` found and one ``other``."""
    near = rows.select("vec_id", "vector", F.explode("near").alias("core"))
    sizes = (near.groupBy("core").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("near_blocks"))
                 .join(rows.where("core >= 0").groupBy("core").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("core_blocks")), "core"))
    sizes = stored(sizes, "core-sizes")

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(f"{other}_blocks") - 1)).alias(other)
        return df.join(F.broadcast(sizes), "core").select(
            "vec_id", "vector", "core", F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks")).cast("int").alias(own), spread)

    def compare(visitors: pa.Table, members: pa.Table) -> pa.Table:
        if not len(visitors) or not len(members):
            return pa.table({"vec_id": pa.array([], pa.int64()), "n": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
        linked = padded(visitors["vector"], width) @ padded(members["vector"], width).T >= least
        ids, inside = visitors["vec_id"].to_numpy(), members["vec_id"].to_numpy()
        n = np.concatenate([linked.sum(axis=1), linked.sum(axis=0)])
        other = np.concatenate([inside[linked.argmax(axis=1)], ids[linked.argmax(axis=0)]])
        return pa.table({"vec_id": np.concatenate([ids, inside])[n > 0], "n": n[n > 0], "other": other[n > 0]})

    keys = ["core", "near", "inner"]
    visitors = dealt(near, "near", "core").toDF("vec_id", "vector", "core", "near", "inner")
    members = dealt(rows.select("vec_id", "vector", "core").where("core >= 0"), "core", "near")
    members = members.toDF("member", "vector", "of", "inner", "near").select(
        F.col("member").alias("vec_id"), "vector", F.col("of").alias("core"), "near", "inner")
    return visitors.groupBy(*keys).cogroup(members.groupBy(*keys)).applyInArrow(compare, "vec_id long, n long, other long")


def duplicate_vectors(vectors: DataFrame, least: float = 0.95, sample_size: int = 20_000, block: int = 4096) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every id of ``vectors`` (``vec_id``, ``vector``).

    Vectors whose cosine is at least ``least`` are linked; ``n_links`` counts
    a vector's links and ``component_id`` is the smallest id reachable over
    links. One vector of each component is kept. No pair below ``least`` is
    linked; pairs whose codes differ much in every part may be missed.

    A vector that is null, zero or holds null or non-finite components has no
    links. Rows with the same id are one vector, the smallest of them; rows
    with a null id are left out. Shorter vectors are filled up with zeros. An
    empty table gives no rows. Only the rotation and the dense places come from
    a sample, of at most ``sample_size`` vectors; they decide how links are
    found, not what is a link.
    """
    units = stored(unit_vectors(vectors), "unit-vectors")
    width = units.agg(F.max(F.size("vector"))).first()[0] or 0
    rest = vectors.select("vec_id").where("vec_id is not null").distinct()
    if not width:
        return rest.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sample = padded(units.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()["vector"], width)
    angle, bits = float(np.arccos(least)), min(width, 64)
    quantiser = Quantiser(*fit_rotation(sample), np.zeros((0, width)))
    quantiser.centres = dense_centres(sample, quantiser.codes(sample), bits, angle)

    rows = stored(placed(units, quantiser, width, angle), "placed-vectors")
    loose = stored(code_links(rows.where("core < 0"), bits, width, least), "loose-links")
    around = stored(core_links(rows, width, least, block), "core-links")
    cores = rows.where("core >= 0").groupBy("core").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("size"))
    inside = rows.select("vec_id", "core").join(F.broadcast(cores), "core")

    found = (loose.select(F.col("a").alias("vec_id"), F.lit(1).cast("long").alias("n")).unionByName(loose.select(F.col("b").alias("vec_id"), F.lit(1).cast("long").alias("n")))
                  .unionByName(around.select("vec_id", "n")).unionByName(inside.select("vec_id", (F.col("size") - 1).alias("n")))
                  .groupBy("vec_id").agg(F.sum("n").alias("n")))
    groups = connected_components(loose.unionByName(around.select(F.col("vec_id").alias("a"), F.col("other").alias("b")))
                                       .unionByName(inside.select(F.col("vec_id").alias("a"), F.col("first").alias("b"))))
    out = (rest.join(found, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
               .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")))
    return out.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings``, whatever their labels."""
    return duplicate_vectors(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
