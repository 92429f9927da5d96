"""How vegetation changed: turnover between time steps, and taxon abundance on a grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biomecast.operators.binning import time_slices
from biomecast.session import materialize


def whole_compositions(percentages: DataFrame) -> DataFrame:
    """The rows of samples without a negative percentage.

    They are stored, as they are read once for the sizes of groups and once for
    their sums. The tasks that sum then hold no counts that are still being joined.
    """
    sample = Window.partitionBy("id_sample")
    return materialize(percentages.withColumn("_least", F.min("percent").over(sample)).where("_least >= 0").drop("_least"))


def mean_composition(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Mean percentage of each taxon over all samples of a group, those without the taxon included."""
    sizes = rows.groupBy(*keys).agg(F.count_distinct("id_sample").alias("_n"))
    sums = rows.groupBy(*keys, "name").agg(F.sum("percent").alias("_sum"))
    return sums.join(sizes, keys).select(*keys, "name", (F.col("_sum") / F.col("_n")).alias("percent"))


def composition_changes(percentages: DataFrame, width: float = 500.0) -> DataFrame:
    """``change`` of each entity from the time step before (older) to ``step``: their squared chord distance.

    Every mean composition belongs to two changes, as the newer and as the older
    side, so one aggregation compares them without joining the table to itself.
    """
    rows = whole_compositions(percentages).withColumn("step", F.floor(F.col("age") / width) * F.lit(width))
    means = mean_composition(rows, ["id_entity", "step"])
    sides = F.array(F.struct(F.col("step").alias("step"), F.lit(True).alias("newer")),
                    F.struct((F.col("step") - width).alias("step"), F.lit(False).alias("newer")))
    share = F.sqrt(F.col("percent") / 100.0)
    per_taxon = (means.select("id_entity", "name", share.alias("root"), F.inline(sides))
                      .groupBy("id_entity", "step", "name")
                      .agg(F.max(F.when(F.col("newer"), F.col("root"))).alias("p"), F.max(F.when(~F.col("newer"), F.col("root"))).alias("q")))
    gap = F.coalesce("p", F.lit(0.0)) - F.coalesce("q", F.lit(0.0))
    return (per_taxon.groupBy("id_entity", "step").agg(F.sum(gap * gap).alias("change"), F.count("p").alias("_p"), F.count("q").alias("_q"))
                     .where("_p > 0 and _q > 0").select("id_entity", "step", "change"))


def mean_turnover(changes: DataFrame) -> DataFrame:
    return changes.groupBy("step").agg(F.count(F.lit(1)).alias("n_entities"), F.avg("change").alias("mean_change"))


def abundance_maps(percentages: DataFrame, cell: float = 5.0) -> DataFrame:
    """Mean percentage of each taxon over the entities of a grid cell and time slice, each entity weighing the same."""
    def corner(c: str):
        return (F.floor(F.col(c) / cell) * F.lit(cell)).cast("double")
    rows = time_slices(whole_compositions(percentages)).withColumns({"cell_x": corner("longitude"), "cell_y": corner("latitude")})
    place = ["centre", "cell_x", "cell_y"]
    sizes = rows.groupBy(*place).agg(F.count_distinct("id_entity").alias("n_entities"))
    return (mean_composition(rows, [*place, "id_entity"]).groupBy(*place, "name").agg(F.sum("percent").alias("_sum"))
            .join(sizes, place).select(*place, "name", "n_entities", (F.col("_sum") / F.col("n_entities")).alias("mean_percent"))
            .where("mean_percent > 0"))
