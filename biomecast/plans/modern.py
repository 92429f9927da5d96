"""Modern surface samples: cleaning, diversity filter, split and biome profiles.

Data stays long, ``(id_sample, name, value)``, so the number of taxa is never
baked into a plan. The wide count table is unpivoted and deduplicated once;
the join with the metadata is a sort-merge join on ``id_sample`` and every
per-sample window after it reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biomecast.constants import (
    N2_MINIMUM, NOT_APPLICABLE, REGION, SPLIT_SEED, SUPPORT_MINIMUM, TRAIN_FRACTION,
)
from biomecast.functions.columns import recode_label, strictly_inside
from biomecast.operators.ranking import bucketed_row_number
from biomecast.session import materialize

PREPARED_COLUMNS = ["id_sample", "id_site", "id_entity", "latitude", "longitude", "pnv", "name", "value"]


def counts_to_long(wide: DataFrame, positive_only: bool = False) -> DataFrame:
    """Wide counts to ``(id_sample, name, value)`` rows of recorded cells.

    Zeros stay (counted and absent) unless ``positive_only``; null cells give
    no row. Repeated count rows are exact copies of one sample. The rows are
    stored with their cells packed, and only those of repeated ids are compared
    with each other; all others, nearly the whole table, are unpacked as they
    are read, without a shuffle.
    """
    taxa = [c for c in wide.columns if c != "id_sample"]
    cells = F.array(*[F.struct(F.lit(i).alias("taxon"), F.col(f"`{t}`").cast("double").alias("value")) for i, t in enumerate(taxa)])
    used = F.filter(cells, lambda c: c["value"] > 0 if positive_only else c["value"].isNotNull())
    packed = materialize(wide.select("id_sample", used.alias("cells")))
    repeated = materialize(packed.groupBy("id_sample").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
                                 .select(F.col("id_sample").alias("_repeated")))
    same = F.col("id_sample").eqNullSafe(F.col("_repeated"))
    return (packed.join(repeated, same, "left_anti").unionByName(packed.join(repeated, same, "left_semi").distinct())
                  .select("id_sample", F.inline("cells"))
                  .select("id_sample", F.get(F.array(*[F.lit(t) for t in taxa]), "taxon").alias("name"), "value"))


def orphan_count_rows(wide: DataFrame, meta: DataFrame) -> DataFrame:
    """Count rows whose sample has no metadata row (id and number of copies)."""
    return (wide.select("id_sample").hint("merge")
                .join(meta.select("id_sample"), "id_sample", "left_anti")
                .groupBy("id_sample").agg(F.count(F.lit(1)).alias("n_rows")))


def usable_metadata(meta: DataFrame, region: dict = REGION) -> DataFrame:
    """Samples inside the study region with a usable label, recoded to biome codes."""
    return (meta.where(strictly_inside(F.col("longitude"), F.col("latitude"), region)
                       & F.col("pnv").isNotNull() & (F.col("pnv") != NOT_APPLICABLE))
                .select("id_sample", "id_site", "id_entity", "latitude", "longitude",
                        recode_label(F.col("pnv")).alias("pnv")))


def prepare_modern(meta: DataFrame, long_counts: DataFrame, region: dict = REGION) -> DataFrame:
    """Positive counts of usable samples joined to their metadata.

    Spark takes counts unpacked from arrays for far fewer than they are and would
    broadcast them through the driver, so the join is told to merge.
    """
    return (long_counts.where(F.col("value") > 0).hint("merge")
                       .join(usable_metadata(meta, region), "id_sample")
                       .select(*PREPARED_COLUMNS))


def hill_n2(prepared: DataFrame, minimum: float = N2_MINIMUM) -> DataFrame:
    """Hill's N2, ``(sum v)^2 / sum v^2``, per sample, and whether it reaches ``minimum``.

    The threshold test compares ``(sum v)^2 >= minimum * sum v^2`` so that
    whole counts are decided exactly at the boundary.
    """
    s = F.sum("value")
    s2 = F.sum(F.col("value") * F.col("value"))
    return (prepared.groupBy("id_sample", "id_entity", "pnv")
                    .agg(s.alias("_s"), s2.alias("_s2"))
                    .select("id_sample", "id_entity", "pnv",
                            (F.col("_s") * F.col("_s") / F.col("_s2")).alias("n2"),
                            (F.col("_s") * F.col("_s") >= F.lit(minimum) * F.col("_s2")).alias("keep")))


def split_key(id_col: str = "id_sample", seed: int = SPLIT_SEED):
    """Lower-case hex md5 of ``'<seed>:<id>'``: a reproducible random order."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")))


def stratified_split(diversity: DataFrame, fraction: float = TRAIN_FRACTION,
                     seed: int = SPLIT_SEED) -> DataFrame:
    """Exact-size split within each label: ``round(fraction * n)`` training samples.

    Candidates are ranked by their hash key; the rank is computed in buckets
    of the key's first four hex digits, so a label holding most samples is
    never ranked in a single task.
    """
    cand = (diversity.where(F.col("keep"))
                     .select("id_sample", "id_entity", "pnv", split_key("id_sample", seed).alias("_key")))
    sizes = cand.groupBy("pnv").agg(F.count(F.lit(1)).alias("_n"))
    quota = sizes.select("pnv", F.bround(F.lit(float(fraction)) * F.col("_n").cast("double"), 0)
                         .cast("long").alias("_t"))
    ranked = bucketed_row_number(cand, ["pnv"], [F.col("_key"), F.col("id_sample")],
                                 F.substring("_key", 1, 4), name="_rank")
    return (ranked.join(quota, "pnv")
                  .select("id_sample", "id_entity", "pnv",
                          F.when(F.col("_rank") <= F.col("_t"), "training").otherwise("test").alias("role")))


def rows_of_role(prepared: DataFrame, split: DataFrame, role: str) -> DataFrame:
    """The prepared rows of the samples with ``role``; their ids grow with the data, so none are broadcast."""
    ids = split.where(F.col("role") == role).select("id_sample")
    return prepared.hint("merge").join(ids, "id_sample", "left_semi")


def supported_taxa(prepared: DataFrame, split: DataFrame, minimum: int = SUPPORT_MINIMUM) -> DataFrame:
    """(label, taxon) pairs held by at least ``minimum`` training samples of the label."""
    return taxa_with_support(rows_of_role(prepared, split, "training"), minimum)


def taxa_with_support(training: DataFrame, minimum: int, by: Sequence[str] = ()) -> DataFrame:
    """:func:`supported_taxa` from training rows; ``by`` names columns that keep several models apart."""
    return (training.groupBy(*by, "pnv", "name").agg(F.count(F.lit(1)).alias("n_samples"))
            .where(F.col("n_samples") >= minimum))


def percent_of_sample(rows: DataFrame, value: str = "value", by: Sequence[str] = ()) -> DataFrame:
    """``100 * value / sum(value)`` within each sample; zero totals give no rows."""
    w = Window.partitionBy("id_sample", *by)
    total = F.sum(value).over(w)
    return (rows.withColumn("_total", total)
                .where(F.col("_total") > 0)
                .withColumn("percent", F.lit(100.0) * F.col(value) / F.col("_total"))
                .drop("_total"))


def training_percentages(prepared: DataFrame, split: DataFrame, supported: DataFrame) -> DataFrame:
    """Percent of each supported taxon relative to the sample's supported counts only."""
    rows = (rows_of_role(prepared, split, "training")
            .join(supported.select("pnv", "name"), ["pnv", "name"], "left_semi"))
    return percent_of_sample(rows).select("id_sample", "id_entity", "pnv", "name", "percent")


def test_percentages(prepared: DataFrame, split: DataFrame) -> DataFrame:
    """Percent of each taxon relative to all of the test sample's counts."""
    return (percent_of_sample(rows_of_role(prepared, split, "test"))
            .select("id_sample", "id_entity", "pnv", "name", "percent"))


def biome_sample_counts(train_pct: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """n(b): training samples of each label with at least one supported row."""
    return (train_pct.select(*by, "pnv", "id_sample").distinct()
                     .groupBy(*by, "pnv").agg(F.count(F.lit(1)).alias("n")))


def biome_profiles(train_pct: DataFrame, supported: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Mean and sample standard deviation of each vocabulary taxon per biome.

    An absent taxon counts as 0 without densifying the data: from the ``k``
    positive values with mean ``m`` and population variance ``v`` among the
    biome's ``n`` samples, ``mean = sum / n`` and
    ``sd = sqrt((k v + m^2 k (n - k) / n) / (n - 1))``, null when ``n = 1``.
    ``by`` names columns of both tables that keep several models apart.
    """
    counts = biome_sample_counts(train_pct, by)
    moments = (train_pct.groupBy(*by, "pnv", "name")
                        .agg(F.count(F.lit(1)).alias("k"), F.sum("percent").alias("s"),
                             F.avg("percent").alias("m"), F.var_pop("percent").alias("v")))
    vocabulary = supported.select(*by, "name").distinct()
    # Every trained biome gets a row for every vocabulary taxon. Both lists are
    # bounded by the schema (labels, taxon columns), so the grid is small. A
    # label with training samples has supported taxa, so the labels are read
    # from the small supported table; the inner join with ``counts`` keeps
    # exactly the labels that have training rows.
    biomes = [r["pnv"] for r in supported.select("pnv").distinct().orderBy("pnv").collect()]
    if not biomes:
        return train_pct.limit(0).select(*by, F.col("pnv").alias("biome"), "name", F.col("percent").alias("mean_taxa"),
                                         F.col("percent").alias("sd_taxa"))
    grid = vocabulary.select(*by, F.explode(F.array(*[F.lit(b) for b in biomes])).alias("pnv"), "name")
    k = F.coalesce(F.col("k"), F.lit(0)).cast("double")
    n = F.col("n").cast("double")
    ss = F.col("k") * F.col("v") + F.col("m") * F.col("m") * F.col("k") * (n - F.col("k")) / n
    sd = (F.when(F.col("n") <= 1, F.lit(None).cast("double"))
           .when(k == 0, F.lit(0.0))
           .otherwise(F.sqrt(F.greatest(ss, F.lit(0.0)) / (n - 1))))
    return (grid.join(F.broadcast(counts), [*by, "pnv"])
                .join(moments, [*by, "pnv", "name"], "left")
                .select(*by, F.col("pnv").alias("biome"), "name",
                        (F.coalesce(F.col("s"), F.lit(0.0)) / n).alias("mean_taxa"),
                        sd.alias("sd_taxa")))
