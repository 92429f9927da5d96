"""Tables behind the reference plots and audits: counts, distributions, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biomecast.constants import DENSITY_POINTS, HISTOGRAM_BINS, NOT_APPLICABLE, REGION, TOP_TAXA
from biomecast.functions.columns import code_of_label, strictly_inside
from biomecast.operators.stats import boxplot_stats, equal_width_histogram, gaussian_kde
from biomecast.plans.modern import biome_sample_counts


def top_taxa(profiles: DataFrame, k: int = TOP_TAXA) -> DataFrame:
    """The ``k`` taxa with the largest mean per biome, ties by name; ranks 1..k.

    Profiles are bounded by labels x vocabulary, so a window per biome is small.
    """
    w = Window.partitionBy("biome").orderBy(F.col("mean_taxa").desc(), F.col("name"))
    return (profiles.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
                    .select("biome", F.col("rank").cast("int"), "name", "mean_taxa"))


def top_taxa_boxplots(top: DataFrame, train_pct: DataFrame) -> DataFrame:
    """Box-plot statistics of each top taxon over its biome's training samples (zeros included)."""
    sizes = biome_sample_counts(train_pct).select(F.col("pnv").alias("biome"), "n")
    pairs = top.select("biome", "name")
    values = (train_pct.select(F.col("pnv").alias("biome"), "name", "percent")
                       .join(pairs, ["biome", "name"], "left_semi"))
    group_sizes = pairs.join(sizes, "biome")
    return boxplot_stats(values, ["biome", "name"], "percent", group_sizes, resolution=100.0)


def top_taxa_occurrence(top: DataFrame, train_pct: DataFrame) -> DataFrame:
    """Training samples of the biome holding each of its top taxa (0 when none)."""
    held = (train_pct.where(F.col("percent") > 0)
                     .groupBy(F.col("pnv").alias("biome"), "name")
                     .agg(F.count_distinct("id_sample").alias("n_samples")))
    return (top.select("biome", "name").join(held, ["biome", "name"], "left")
               .select("biome", "name", F.coalesce("n_samples", F.lit(0)).cast("long").alias("n_samples")))


def samples_per_biome(train_pct: DataFrame, test_pct: DataFrame) -> DataFrame:
    def per(df: DataFrame, role: str) -> DataFrame:
        return (df.select("pnv", "id_sample").distinct().groupBy("pnv")
                  .agg(F.count(F.lit(1)).alias("n_samples"))
                  .select(F.lit(role).alias("role"), "pnv", "n_samples"))
    return per(train_pct, "training").unionByName(per(test_pct, "test"))


def dataset_counts(prepared: DataFrame, fossil_pct: DataFrame) -> DataFrame:
    modern = prepared.agg(F.lit("modern").alias("dataset"),
                          F.count_distinct("id_site").alias("n_sites"),
                          F.count_distinct("id_entity").alias("n_entities"),
                          F.count_distinct("id_sample").alias("n_samples"))
    fossil = fossil_pct.agg(F.lit("fossil").alias("dataset"), F.lit(None).cast("long").alias("n_sites"),
                            F.count_distinct("id_entity").alias("n_entities"),
                            F.count_distinct("id_sample").alias("n_samples"))
    return modern.unionByName(fossil)


def null_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """Null (or NaN) values per column and per table, in one pass per table."""
    out = None
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        cols = []
        for f in df.schema.fields:
            missing = F.col(f.name).isNull()
            if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
                missing = missing | F.isnan(F.col(f.name))
            aggs.append(F.count_if(missing).alias(f"_n{len(cols)}"))
            cols.append(f.name)
        row = df.agg(*aggs)
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("n_null"))
                            for i, c in enumerate(cols)],
                          F.struct(F.lit("*").alias("column_name"),
                                   sum((F.col(f"_n{i}") for i in range(len(cols))), F.lit(0)).alias("n_null")))
        part = row.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"), F.inline(entries))
        part = part.select("table_name", "column_name", F.col("n_null").cast("long"),
                           F.col("n_rows").cast("long"))
        out = part if out is None else out.unionByName(part)
    return out


def label_audit(meta: DataFrame) -> DataFrame:
    """Each raw label (null included), its code if it maps to one, and its sample count."""
    return (meta.groupBy("pnv").agg(F.count(F.lit(1)).alias("n_samples"))
                .select("pnv", code_of_label(F.col("pnv")).alias("code"), "n_samples",
                        code_of_label(F.col("pnv")).isNotNull().alias("usable")))


def n2_histogram(diversity: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    return equal_width_histogram(diversity.select("n2"), "n2", bins)


def score_density(pairs: DataFrame, points: int = DENSITY_POINTS) -> DataFrame:
    return gaussian_kde(pairs, ["biome", "paired_biome"], ["biome", "paired_biome", "class"], "score",
                        points, resolution=float(1 << 16))


def counts_quarantine(wide: DataFrame, meta: DataFrame, region: dict = REGION) -> DataFrame:
    """Count rows' samples that the modern preparation drops, with the first reason."""
    taxa = [c for c in wide.columns if c != "id_sample"]
    positive = F.coalesce(F.greatest(*[F.col(c) for c in taxa]) > 0, F.lit(False))
    per_sample = wide.groupBy("id_sample").agg(F.count(F.lit(1)).alias("n_rows"),
                                               F.max(positive).alias("_pos"))
    m = meta.select("id_sample", "latitude", "longitude", "pnv", F.lit(True).alias("_meta"))
    reason = (F.when(F.col("_meta").isNull(), "no_metadata")
               .when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no_position")
               .when(~strictly_inside(F.col("longitude"), F.col("latitude"), region), "outside_region")
               .when(F.col("pnv").isNull() | (F.col("pnv") == NOT_APPLICABLE), "no_label")
               .when(~F.col("_pos"), "no_positive_count"))
    return (per_sample.join(m, "id_sample", "left")
                      .withColumn("reason", reason).where(F.col("reason").isNotNull())
                      .select("id_sample", "reason", F.col("n_rows").cast("long")))


def wide_percentages(pct: DataFrame, ids: list[str], names: list[str]) -> DataFrame:
    """One zero-filled column per taxon in ``names`` (sorted), keyed by ``ids``."""
    names = sorted(names)
    wide = pct.groupBy(*ids).pivot("name", names).agg(F.first("percent"))
    return wide.fillna(0.0, subset=names).select(*ids, *names)


def overlay_points(split: DataFrame, meta: DataFrame, predictions: DataFrame) -> DataFrame:
    """Distinct (role, entity, biome, position) rows for map overlays."""
    pos = meta.select("id_sample", "latitude", "longitude")
    modern = (split.join(pos, "id_sample")
                   .select("role", "id_entity", F.col("pnv").alias("biome"), "latitude", "longitude"))
    fossil = predictions.select(F.lit("fossil").alias("role"), "id_entity",
                                F.lit(None).cast("string").alias("biome"), "latitude", "longitude")
    return modern.unionByName(fossil).distinct()
