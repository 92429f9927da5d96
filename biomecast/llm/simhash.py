"""Near-duplicate documents by SimHash fingerprints and a general pigeonhole search.

Two fingerprints are linked when few of their 64 bits differ. To find links
without comparing everything, the bits are grouped into parts, correlated bits
together, and each part gets a distance threshold of its own. If the thresholds
plus one sum up to the allowed distance plus one, every linked pair is within
the threshold in some part. A dynamic programme picks the thresholds with the
fewest estimated candidates; candidates are then verified on all bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from biomecast.llm.common import read_table, stored
from biomecast.llm.components import connected_components

BITS = 64


def fingerprint(data: bytes, words: int, seed: int = 42) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, repeats included.

    A-Z are read in lower case and words are split at ASCII white space. A text
    with fewer words is a single shingle; one without words gives 0.
    """
    found = data.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(words, len(found)) - 1
    shingles = zip(starts[:len(found) - last].tolist(), ends[last:].tolist())
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint_column(text: Column, words: int) -> Column:
    """The fingerprint as a signed 64-bit integer; a null text has no words."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", words)
                         for t in texts.cast(pa.large_binary())], pa.int64())
    return fingerprints(text)


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits into equal parts, each grown from its most correlated bits."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0) if len(bits) else 0
    spread = np.sqrt((bits ** 2).sum(axis=0)) + 1e-9
    tied = np.abs(bits.T @ bits) / np.outer(spread, spread)
    left, groups = list(range(BITS)), []
    for i in range(parts):
        size = len(left) // (parts - i)
        group = [left.pop(0)]
        while len(group) < size:
            best = max(left, key=lambda b: (tied[b, group].sum(), -b))
            left.remove(best)
            group.append(best)
        groups.append(group)
    return groups


def flips(bits: list[int], distance: int) -> list[int]:
    """All masks that change at most ``distance`` of ``bits``."""
    return [sum(1 << b for b in chosen) for k in range(distance + 1) for chosen in combinations(bits, k)]


def search_plan(sample: np.ndarray, n: int, distance: int, max_probe: int = 2) -> list[tuple[int, list[int]]]:
    """The parts to probe, each as (mask of its bits, flips to try), with the least estimated work.

    For 2 to ``distance + 1`` parts, the share of pairs within each threshold
    is measured on the sample (never taken below that of random bits), and a
    dynamic programme divides ``distance + 1`` among the parts: a part that
    gets g is probed at threshold g - 1, or not at all for g = 0.
    """
    best: tuple[float, list[tuple[int, list[int]]]] = (np.inf, [])
    for parts in range(1, distance + 2):
        groups = group_bits(sample, parts)
        plans: dict[int, tuple[float, list[tuple[list[int], int]]]] = {0: (0.0, [])}
        for group in groups:
            mask = np.uint64(sum(1 << b for b in group))
            near = np.bincount(np.bitwise_count((sample[:, None] ^ sample[None, :]) & mask).ravel(), minlength=BITS + 1)
            near[0] -= len(sample)
            near = np.cumsum(near) / max(1, len(sample) * (len(sample) - 1))
            following: dict[int, tuple[float, list[tuple[list[int], int]]]] = {}
            for used, (cost, chosen) in plans.items():
                for g in range(min(distance + 1 - used, max_probe + 1) + 1):
                    work = 0.0
                    if g:
                        probes = len(flips(group, g - 1))
                        work = 2.0 * n * (1 + probes) + n * n * max(near[g - 1], probes / 2.0 ** len(group))
                    if cost + work < following.get(used + g, (np.inf,))[0]:
                        following[used + g] = (cost + work, chosen + [(group, g - 1)] * bool(g))
            plans = following
        if plans.get(distance + 1, (np.inf,))[0] < best[0]:
            cost, chosen = plans[distance + 1]
            best = (cost, [(sum(1 << b for b in group), flips(group, t)) for group, t in chosen])
    return best[1]


def signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(prints: DataFrame, distance: int, sample_size: int = 2000) -> DataFrame:
    """Links (a, b) between the ``node`` values of distinct fingerprints (``fp``) within ``distance`` bits.

    Only the plan rests on a sample (of at most ``sample_size``); every
    fingerprint is indexed and probed, so no link is lost.
    """
    rows = prints.orderBy(F.xxhash64("fp")).limit(sample_size).select("fp").collect()
    sample = np.array([r[0] for r in rows], dtype=np.int64).view(np.uint64)
    plan = search_plan(sample, prints.count(), distance)

    def keyed(name: str, probing: bool) -> DataFrame:
        keys = [F.struct(F.lit(i).alias("part"), F.col("fp").bitwiseAND(F.lit(signed(mask))).bitwiseXOR(F.lit(signed(flip))).alias("key"))
                for i, (mask, tried) in enumerate(plan) for flip in (tried if probing else [0])]
        return prints.select(F.col("node").alias(name), F.col("fp").alias(f"fp_{name}"), F.explode(F.array(*keys)).alias("k")).select(
            name, f"fp_{name}", "k.part", "k.key")

    differing = F.bit_count(F.col("fp_a").bitwiseXOR(F.col("fp_b")))
    return (keyed("a", False).join(keyed("b", True), ["part", "key"])
            .where((F.col("fp_a") < F.col("fp_b")) & (differing <= distance)).select("a", "b").distinct())


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fp`` and ``component_id`` (smallest id reachable over links) for every document.

    Fingerprints of ``words``-word shingles are linked at ``distance`` or fewer
    differing bits. Equal fingerprints are one node, so groups of copies cost
    nothing. Null and empty texts share the fingerprint 0; repeated rows all
    stay; other columns are ignored.
    """
    prints = stored(docs.select("doc_id", fingerprint_column(F.col("text"), words).alias("fp")), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    found = connected_components(fingerprint_links(distinct, distance))
    groups = distinct.join(found, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fp").select("doc_id", "fp", "component_id")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
