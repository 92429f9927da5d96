"""Standardised distance of samples to biome profiles, and the best biome.

Scores are computed in one pass per sample: the profiles are pivoted to one
row per taxon (bounded by the vocabulary, so broadcast), each sample row
gets one term column per biome, and a single ``groupBy(id_sample)`` sums the
terms. This avoids multiplying the sample rows by the number of biomes before
the aggregation and keeps the whole computation in generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biomecast.constants import BIOMES, EPSILON, SCALE
from biomecast.functions.columns import round_score


def _safe(biome: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in biome)


def profiles_wide(profiles: DataFrame, biomes: Sequence[str] = BIOMES, by: Sequence[str] = ()) -> DataFrame:
    """One row per taxon with ``mean_taxa_<B>`` and ``sd_taxa_<B>`` per biome.

    A biome without profile rows gives null columns; other labels are left out.
    """
    aggs = []
    for b in biomes:
        hit = F.col("biome") == F.lit(b)
        aggs.append(F.max(F.when(hit, F.col("mean_taxa"))).alias(f"mean_taxa_{b}"))
        aggs.append(F.max(F.when(hit, F.col("sd_taxa"))).alias(f"sd_taxa_{b}"))
    return profiles.groupBy(*by, "name").agg(*aggs)


def score_matrix(rows: DataFrame, profiles: DataFrame, keys: Sequence[str] = ("id_sample",),
                 biomes: Sequence[str] = BIOMES, epsilon: float = EPSILON,
                 scale: float = SCALE, by: Sequence[str] = ()) -> DataFrame:
    """Distance and similarity of each sample to each biome, one row per sample.

    ``rows`` holds ``name`` and ``percent`` plus the ``keys`` (the sample id
    first, then attributes that depend on it). Only rows whose taxon is in
    the vocabulary contribute; a null spread makes that biome's distance null.
    Output columns: the keys, ``d_<B>`` (distance) and ``s_<B>`` (similarity
    rounded to 9 places). Samples without a vocabulary row give no row.
    ``by`` names those of the ``keys`` that tell several models' profiles apart.
    """
    wide = profiles_wide(profiles, biomes, by)
    joined = rows.select(*keys, "name", "percent").join(F.broadcast(wide), [*by, "name"])
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for b in biomes:
        mean, sd = F.col(f"mean_taxa_{b}"), F.col(f"sd_taxa_{b}")
        diff = F.col("percent") - mean
        term = diff * diff / ((sd + epsilon) * (sd + epsilon))
        tag = _safe(b)
        aggs += [F.sum(term).alias(f"_sum_{tag}"), F.count(term).alias(f"_nterm_{tag}"),
                 F.count(mean).alias(f"_nmean_{tag}")]
    summed = joined.groupBy(*keys).agg(*aggs)
    # One projection builds every output column, which keeps the plan (and
    # its analysis on the driver) small.
    dists: list[Column] = []
    flags: list[Column] = []
    sims: list[Column] = []
    for b in biomes:
        tag = _safe(b)
        has_profile = F.col(f"_nmean_{tag}") > 0
        complete = F.col(f"_nterm_{tag}") == F.col("_rows")
        dist = F.when(has_profile & complete, F.sqrt(F.col(f"_sum_{tag}")))
        dists.append(dist.alias(f"d_{tag}"))
        flags.append(F.when(has_profile, F.lit(1)).alias(f"h_{tag}"))
        sims.append(round_score(F.exp(-dist / scale)).alias(f"s_{tag}"))
    cols = [F.col(k) for k in keys]
    return summed.select(*cols, *[c for pair in zip(dists, flags) for c in pair], *sims)


def scores_long(matrix: DataFrame, keys: Sequence[str] = ("id_sample",),
                biomes: Sequence[str] = BIOMES, scale: float = SCALE) -> DataFrame:
    """Long ``(keys, biome, distance, simi_score)`` rows, unrounded similarity.

    One row per sample and biome that has profiles.
    """
    entries = F.array(*[
        F.struct(F.lit(b).alias("biome"), F.col(f"d_{_safe(b)}").alias("distance"),
                 F.col(f"h_{_safe(b)}").alias("has"))
        for b in biomes])
    return (matrix.select(*keys, F.inline(entries))
                  .where(F.col("has").isNotNull())
                  .select(*keys, "biome", "distance",
                          F.exp(-F.col("distance") / scale).alias("simi_score")))


def score_map(biomes: Sequence[str] = BIOMES) -> Column:
    """Map from biome code to the row's rounded similarity."""
    return F.map_from_arrays(F.array(*[F.lit(b) for b in biomes]),
                             F.array(*[F.col(f"s_{_safe(b)}") for b in biomes]))


def best_biomes(matrix: DataFrame, keys: Sequence[str] = ("id_sample",),
                biomes: Sequence[str] = BIOMES) -> DataFrame:
    """Every biome at the sample's maximum rounded score; ties give several rows.

    The maximum is taken across the row's columns, so no shuffle is needed.
    Null scores never win; a sample whose scores are all null gives no row.
    """
    best = F.greatest(*[F.col(f"s_{_safe(b)}") for b in biomes])
    entries = F.array(*[F.struct(F.lit(b).alias("biome"), F.col(f"s_{_safe(b)}").alias("simi_score"))
                        for b in biomes])
    return (matrix.withColumn("_best", best)
                  .select(*keys, "_best", F.inline(entries))
                  .where(F.col("simi_score") == F.col("_best"))
                  .drop("_best"))
