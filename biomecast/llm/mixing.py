"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words. A source with fewer words than
its target first repeats all its documents a whole number of times; the rest
of the target is sampled. Documents are ranked by their random odds divided by
their inclusion odds, and the smallest ranks are taken until the words wanted
are reached, so a sample has a fixed size and unequal inclusion probabilities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from biomecast.llm.common import WORD, read_table, stored


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_odds(seed: int) -> Column:
    """u / (1 - u) for a uniform u that depends only on the document and the seed."""
    h = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    u = (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / float(1 << 53)
    return u / (1 - u)


def source_targets(totals: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Share all words among the sources by weight, none above ``max_repeats`` times its own.

    ``totals`` holds one row per source (``source``, ``source_size``, ``n_docs``).
    Sources take the weights in turn, in code-point order with null last. What
    a full source cannot take goes to the others by weight: sorted by the level
    at which each fills up, the full ones come first, so running sums suffice.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*[F.lit(float(x)) for x in weights]),
                     ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(max_repeats)
    d = totals.withColumn("_w", w).withColumn("_limit", limit).withColumn("_fills_at", limit / F.col("_w"))
    everything = Window.partitionBy()
    filled = Window.orderBy("_fills_at", F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    d = d.withColumn("_level", rest / F.sum("_w").over(filled.rowsBetween(0, Window.unboundedFollowing)))
    level = F.max(F.when(F.col("_level") <= F.col("_fills_at"), F.col("_level"))).over(everything)
    return (d.withColumn("target", F.least("_limit", F.col("_w") * level))
             .drop("_w", "_limit", "_fills_at", "_level"))


def inclusion(targets: DataFrame) -> DataFrame:
    """Add each source's certain copies and the inclusion odds of one copy more."""
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    part = F.col("_ratio") - F.col("whole")
    return (targets.withColumn("_ratio", ratio).withColumn("whole", F.floor("_ratio"))
                   .withColumn("odds", part / (1 - part))
                   .withColumn("wanted", F.col("target") - F.col("whole") * F.col("source_size")).drop("_ratio"))


def rank_value() -> Column:
    """Pareto rank: random odds over inclusion odds; null where no copy is left to sample."""
    return F.when(F.col("odds") > 0, F.col("_random_odds") / (F.col("odds") * F.col("_preference")))


def mixing_plan(docs: DataFrame, weights: Sequence[float], max_repeats: int, seed: int,
                preference: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The measured documents and, per source, the copies to take and the last rank that is sampled.

    The cut lies where the running total of words comes nearest to what is
    wanted. It is found in about sqrt(n) buckets of ranks per source, and then
    inside a single bucket, so a source of any size never sits in one task.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"), random_odds(seed).alias("_random_odds"),
        (F.lit(1.0) if preference is None else preference.cast("double")).alias("_preference")), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    plan = stored(inclusion(source_targets(totals, weights, max_repeats)), "mix-targets")

    ranked = sized.join(plan, sized["source"].eqNullSafe(plan["source"])).select(
        plan["source"], "size", "wanted", "n_docs", rank_value().alias("rank")).where("rank is not null")
    buckets = F.ceil(F.sqrt("n_docs"))
    ranked = ranked.withColumn("bucket", F.floor(F.col("rank") / (1 + F.col("rank")) * buckets))
    sums = ranked.groupBy("source", "wanted", "bucket").agg(F.sum("size").alias("words"))
    up_to = Window.partitionBy("source").orderBy("bucket")
    crossing = (sums.withColumn("before", F.sum("words").over(up_to) - F.col("words"))
                    .where("before <= wanted").groupBy("source")
                    .agg(F.max_by("before", "bucket").alias("before"), F.max("bucket").alias("bucket")))
    inside = ranked.alias("r").join(crossing.alias("c"), F.expr("r.source <=> c.source and r.bucket = c.bucket")).select(
        "r.source", "size", "wanted", "rank", "before")
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("source").orderBy("rank")) - F.col("size") / 2
    last = (inside.withColumn("taken", middle <= F.col("wanted")).groupBy("source")
                  .agg(F.max(F.when(F.col("taken"), F.col("rank"))).alias("in_rank"),
                       (F.min("rank")).alias("first_rank")))
    cuts = last.select(F.col("source").alias("_source"), "in_rank", "first_rank")
    plan = plan.join(cuts, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
    return sized, stored(plan, "mix-plan")


def copies() -> Column:
    """How often the mix takes a document, from its rank and its source's plan."""
    sampled = F.coalesce(rank_value() <= F.col("in_rank"), rank_value() < F.col("first_rank"), F.lit(False))
    return (F.col("whole") + sampled.cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, seed: int = 17,
                preference: Column | None = None) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as the mix takes it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. ``preference`` scales a
    document's inclusion odds against others of its source (default: all
    equal). Null sources form a source of their own, null or empty texts have
    no words and are repeated like their neighbours, exact repeats of a row
    share its fate, and an empty table gives an empty mix. The same seed gives
    the same mix.
    """
    _, plan = mixing_plan(docs, weights, max_repeats, seed, preference)
    plan = plan.select(F.col("source").alias("_source"), "whole", "odds", "in_rank", "first_rank")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    marked = (docs.select("source", row, random_odds(seed).alias("_random_odds"),
                          (F.lit(1.0) if preference is None else preference.cast("double")).alias("_preference"))
                  .join(plan, F.col("source").eqNullSafe(F.col("_source"))).select("row", copies().alias("copies")))
    return (marked.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
                  .select("row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of all ``documents`` by weights 1, 2, 3 takes of each document, in words."""
    sized, plan = mixing_plan(read_table(spark, folder, "documents"), (1, 2, 3), 3, 17)
    return (sized.join(plan.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
                 .select("doc_id", "size", "source_size", "target", (copies() * F.col("size")).alias("taken"),
                         "source"))
