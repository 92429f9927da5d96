"""Dating tables for age-depth modelling: cleaning, hiatuses, sample depths.

Cleaning follows a fixed order of rules so that every dating row ends up in
exactly one of three tables: usable dates, hiatuses, or rejects with the
first reason that applies. Entity-level work is grouped by ``id_entity``
with partial aggregation, so one very large core does not dominate a task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biomecast.constants import (
    HIATUS_PATTERN, MISSING_AGE_CODES, NOT_GIVEN_PATTERN, RADIOCARBON_PATTERN,
)
from biomecast.functions.columns import contains_any, decimal_number, null_codes
from biomecast.functions.names import clean_name
from biomecast.operators.ranking import bucketed_fill, bucketed_row_number, with_place
from biomecast.session import materialize

CLEAN_COLUMNS = ["id_date", "id_entity", "entity_name", "lab_num", "age", "error", "depth", "cc"]


def calibration_code(date_type: Column, latitude: Column) -> Column:
    """Curve code: 0 unless a radiocarbon-like type; then 3 south of -15,
    4 within the tropics and 1 otherwise (a missing latitude included)."""
    return (F.when(~contains_any(date_type, RADIOCARBON_PATTERN), F.lit(0))
             .when(latitude <= -15, F.lit(3))
             .when((latitude > -15) & (latitude < 15), F.lit(4))
             .otherwise(F.lit(1)).cast("int"))


def _with_entities(dates: DataFrame, entities: DataFrame, how: str = "inner") -> DataFrame:
    return dates.join(entities.select("id_entity", "entity_name", "latitude"), "id_entity", how)


def _classified(dates: DataFrame, entities: DataFrame) -> DataFrame:
    """Every dating row with its parsed fields and its fate ('date', 'hiatus' or a reason)."""
    rows = dates.join(
        entities.select("id_entity", "entity_name", "latitude", F.lit(True).alias("_has_entity")),
        "id_entity", "left")
    is_hiatus = contains_any(F.col("date_type"), HIATUS_PATTERN)
    no_age = F.col("age_c14").isNull() | contains_any(F.col("age_c14"), NOT_GIVEN_PATTERN)
    c14 = decimal_number(F.col("age_c14"))
    age = null_codes(c14, MISSING_AGE_CODES)
    fate = (F.when(F.col("_has_entity").isNull(), "no_entity")
             .when(F.col("date_type").isNull(), "no_type")
             .when(is_hiatus, "hiatus")
             .when(no_age, "no_age")
             .when(age.isNotNull(), "date")
             .when(c14.isNull(), "not_a_number")
             .otherwise("missing_code"))
    return rows.select(
        "id_date", "id_entity", "entity_name", "lab_num", "date_type", "age_c14", "age_calib", "entered_at",
        age.alias("age"),
        F.when(F.col("error") > 0, F.col("error")).otherwise(F.lit(1.0)).alias("error"),
        decimal_number(F.col("depth_cm")).alias("depth"),
        calibration_code(F.col("date_type"), F.col("latitude")).alias("cc"),
        fate.alias("fate"))


def clean_dates(dates: DataFrame, entities: DataFrame, with_entered_at: bool = False) -> DataFrame:
    """Usable dates: ``(id_date, id_entity, entity_name, lab_num, age, error, depth, cc)``.

    Rows of entities missing from ``entities``, hiatuses, missing types,
    missing or 'not given' ages, non-numeric ages and missing-value codes are
    dropped. Calibrated ages are not used.
    """
    cols = CLEAN_COLUMNS + (["entered_at"] if with_entered_at else [])
    return _classified(dates, entities).where(F.col("fate") == "date").select(*cols)


def calibrated_dates(dates: DataFrame, entities: DataFrame) -> DataFrame:
    """Dates with a calibrated age, in years before 1950: ``(id_date, id_entity, age, depth)``.

    Hiatuses, rows without a type and entities missing from ``entities`` are
    dropped. Radiocarbon ages are another time scale and are not used.
    """
    return (_with_entities(dates, entities)
            .where(F.col("date_type").isNotNull() & ~contains_any(F.col("date_type"), HIATUS_PATTERN))
            .select("id_date", "id_entity",
                    null_codes(decimal_number(F.col("age_calib")), MISSING_AGE_CODES).alias("age"),
                    decimal_number(F.col("depth_cm")).alias("depth"))
            .where(F.col("age").isNotNull()))


def hiatus_depths(dates: DataFrame, entities: DataFrame, with_entered_at: bool = False) -> DataFrame:
    """Rows marking a sedimentary break, with their depth parsed (null if not a number)."""
    cols = ["id_date", "id_entity", "depth"] + (["entered_at"] if with_entered_at else [])
    return (dates.join(entities.select("id_entity"), "id_entity", "left_semi")
                 .where(contains_any(F.col("date_type"), HIATUS_PATTERN))
                 .withColumn("depth", decimal_number(F.col("depth_cm")))
                 .select(*cols))


def rejected_dates(dates: DataFrame, entities: DataFrame) -> DataFrame:
    """Rows that are neither usable dates nor hiatuses, with the first failing reason."""
    return (_classified(dates, entities).where(~F.col("fate").isin("date", "hiatus"))
            .select("id_date", "id_entity", "date_type", "age_c14", F.col("fate").alias("reason")))


def calibrated_only_dates(dates: DataFrame, entities: DataFrame) -> DataFrame:
    """Rejected rows without a usable radiocarbon age whose calibrated age is one.

    ``age`` is in calibrated years before 1950, a scale of its own: these rows
    must not be mixed with the ages of :func:`clean_dates`.
    """
    return (_classified(dates, entities)
            .where(F.col("fate").isin("no_age", "not_a_number", "missing_code"))
            .withColumn("age", null_codes(decimal_number(F.col("age_calib")), MISSING_AGE_CODES))
            .where(F.col("age").isNotNull())
            .select("id_date", "id_entity", "entity_name", "lab_num", "age", "error", "depth"))


def calibration_codes(dates: DataFrame, entities: DataFrame) -> DataFrame:
    return (_with_entities(dates, entities)
            .select("id_date", "date_type", "latitude",
                    calibration_code(F.col("date_type"), F.col("latitude")).alias("cc")))


def entity_names(entities: DataFrame) -> DataFrame:
    """Clean, file-safe name per entity and whether another entity shares it."""
    named = entities.select("id_entity", "entity_name", clean_name(F.col("entity_name")).alias("clean_name"))
    shared = (named.groupBy("clean_name")
                   .agg((F.count_distinct("id_entity") > 1).alias("collides")))
    return named.join(shared, "clean_name").select("id_entity", "entity_name", "clean_name", "collides")


def numbered_depths(samples: DataFrame, entities: DataFrame, bucket_rows: int = 1 << 18) -> DataFrame:
    """Samples of known entities numbered 1, 2, ... by depth (nulls last), then id.

    Depths are numbered in buckets of about ``bucket_rows`` rows, so a very
    long core, or very many samples at one depth, are numbered by many tasks.
    """
    rows = (samples.join(entities.select("id_entity"), "id_entity", "left_semi")
                   .select("id_entity", "id_sample", F.col("depth_cm").alias("depth")))
    ranked = bucketed_row_number(with_place(rows, "depth", F.col("id_sample"), bucket_rows), ["id_entity"],
                                 [F.col("depth").asc_nulls_last(), F.col("id_sample")], F.col("_place"), "id")
    return ranked.select("id_entity", "id_sample", F.col("id").cast("int").alias("id"), "depth")


def interpolated_ages(numbered: DataFrame, clean: DataFrame, hiatuses: DataFrame,
                      bucket_rows: int = 1 << 18) -> DataFrame:
    """Linear age between the nearest dates above and below, never across a hiatus.

    Dates at one depth merge into their mean age. Rows are ordered by depth,
    then hiatus, date, sample, so a date or sample at a hiatus depth belongs
    to the deeper segment. The nearest event above and below each sample is
    found with bucketed forward fills in both directions; a hiatus on either side, or
    no date at all, gives a null age.
    """
    dates = (clean.where(F.col("depth").isNotNull())
                  .groupBy("id_entity", "depth").agg(F.avg("age").alias("age"))
                  .select("id_entity", "depth", F.lit(1).alias("kind"), "age",
                          F.lit(None).cast("long").alias("id_sample")))
    breaks = (hiatuses.where(F.col("depth").isNotNull()).select("id_entity", "depth").distinct()
                      .select("id_entity", "depth", F.lit(0).alias("kind"),
                              F.lit(None).cast("double").alias("age"),
                              F.lit(None).cast("long").alias("id_sample")))
    samples = (numbered.where(F.col("depth").isNotNull())
                       .select("id_entity", "depth", F.lit(2).alias("kind"),
                               F.lit(None).cast("double").alias("age"), "id_sample"))
    events = with_place(dates.unionByName(breaks).unionByName(samples), "depth", F.col("id_sample"), bucket_rows)
    marker = F.when(F.col("kind") < 2, F.struct(F.col("depth").alias("d"), F.col("age").alias("a"),
                                                (F.col("kind") == 0).alias("brk")))
    # The nearest event above is a forward fill in (depth, kind, id) order and
    # the nearest below a fill in the reverse order; both run per depth bucket
    # with a carry from earlier buckets, so one long core is split over many
    # tasks. Only samples carry an id, and one event at most sits at a depth
    # and kind, so the order is unique.
    sid = F.coalesce(F.col("id_sample"), F.lit(-1).cast("long"))
    filled = bucketed_fill(events, ["id_entity"], [F.col("depth"), F.col("kind"), sid],
                           F.col("_place"), marker, "_up")
    # The second fill reads its input three times (rows, bucket ends, bucket
    # list); materialising the first fill keeps it from being recomputed.
    filled = bucketed_fill(materialize(filled), ["id_entity"], [-F.col("depth"), -F.col("kind"), -sid],
                           -F.col("_place"), marker, "_down")
    d, a, b = F.col("depth"), F.col("_up"), F.col("_down")
    usable_up = a.isNotNull() & ~a["brk"]
    usable_down = b.isNotNull() & ~b["brk"]
    age = (F.when(usable_up & (a["d"] == d), a["a"])
            .when(usable_up & usable_down,
                  a["a"] + (d - a["d"]) * (b["a"] - a["a"]) / (b["d"] - a["d"])))
    return (filled.where(F.col("kind") == 2)
                  .select("id_entity", "id_sample", "depth", age.alias("age")))


def sample_ages_with_model(samples: DataFrame, model_ages: DataFrame) -> DataFrame:
    """Each fossil sample's age from its table, or from the age model where the table has none.

    ``model_ages`` holds ``(id_sample, age)`` from an age-depth model on the
    table's time scale, years before 1950, such as :func:`interpolated_ages`
    over :func:`calibrated_dates`. A numeric table age wins; a sample whose table
    age is missing or not a number takes the model's age. ``age_source`` says
    which one was used and is null when neither gives an age. Both inputs hold
    one row per sample, so the join is one-to-one.
    """
    table = samples.select("id_sample", "id_entity", F.col("depth_cm").alias("depth"),
                           decimal_number(F.col("age")).alias("table_age"))
    model = model_ages.select("id_sample", F.col("age").alias("model_age"))
    source = (F.when(F.col("table_age").isNotNull(), F.lit("table"))
               .when(F.col("model_age").isNotNull(), F.lit("model")))
    return (table.join(model, "id_sample", "left")
                 .select("id_sample", "id_entity", "depth", "table_age", "model_age",
                         F.coalesce("table_age", "model_age").alias("age"), source.alias("age_source")))


def dated_entities(entities: DataFrame, clean: DataFrame) -> DataFrame:
    """Per entity with a clean date: names, number of dates and whether it can be written.

    ``written`` is false when another entity of this set has the same clean name.
    """
    n_dates = clean.groupBy("id_entity").agg(F.count(F.lit(1)).alias("n_dates"))
    names = entities.select("id_entity", "entity_name", clean_name(F.col("entity_name")).alias("clean_name"))
    base = names.join(n_dates, "id_entity")
    shared = base.groupBy("clean_name").agg((F.count(F.lit(1)) == 1).alias("written"))
    return base.join(shared, "clean_name")


def age_model_summary(entities: DataFrame, clean: DataFrame, numbered: DataFrame,
                      hiatuses: DataFrame) -> DataFrame:
    """:func:`dated_entities` with the number of sample depths and hiatuses of each."""
    n_depths = numbered.groupBy("id_entity").agg(F.count(F.lit(1)).alias("n_depths"))
    n_hiatuses = hiatuses.groupBy("id_entity").agg(F.count(F.lit(1)).alias("n_hiatuses"))
    return (dated_entities(entities, clean)
                .join(n_depths, "id_entity", "left").join(n_hiatuses, "id_entity", "left")
                .select("id_entity", "entity_name", "clean_name", "n_dates",
                        F.coalesce("n_depths", F.lit(0)).cast("long").alias("n_depths"),
                        F.coalesce("n_hiatuses", F.lit(0)).cast("long").alias("n_hiatuses"),
                        "written"))


def readiness(entities: DataFrame, clean: DataFrame, numbered: DataFrame,
              hiatuses: DataFrame) -> DataFrame:
    """Per entity: dates, hiatuses, samples, dated depth range and samples inside it."""
    date_stats = clean.groupBy("id_entity").agg(
        F.count(F.lit(1)).alias("n_dates"), F.min("depth").alias("min_date_depth"),
        F.max("depth").alias("max_date_depth"))
    n_hiatuses = hiatuses.groupBy("id_entity").agg(F.count(F.lit(1)).alias("n_hiatuses"))
    inside = (F.col("depth") >= F.col("min_date_depth")) & (F.col("depth") <= F.col("max_date_depth"))
    sample_stats = (numbered.join(date_stats.select("id_entity", "min_date_depth", "max_date_depth"),
                                  "id_entity", "left")
                            .groupBy("id_entity")
                            .agg(F.count(F.lit(1)).alias("n_samples"),
                                 F.count(F.when(inside, 1)).alias("n_samples_dated")))
    zero = F.lit(0).cast("long")
    return (entities.select("id_entity", "entity_name")
                    .join(date_stats, "id_entity", "left")
                    .join(n_hiatuses, "id_entity", "left")
                    .join(sample_stats, "id_entity", "left")
                    .select("id_entity", "entity_name",
                            F.coalesce("n_dates", zero).alias("n_dates"),
                            F.coalesce("n_hiatuses", zero).alias("n_hiatuses"),
                            F.coalesce("n_samples", zero).alias("n_samples"),
                            "min_date_depth", "max_date_depth",
                            F.coalesce("n_samples_dated", zero).alias("n_samples_dated")))


def scenario_pairs(acc: tuple[float, float, float], thick: tuple[float, float, float],
                   max_scenarios: int) -> list[tuple[float, float]]:
    """The first ``max_scenarios`` (acc, thick) pairs of two ranges given as (first, last, step)."""
    def steps(lo: float, hi: float, by: float) -> list[float]:
        out, v = [], lo
        while v <= hi + 1e-9:
            out.append(round(v, 10))
            v += by
        return out

    return [(a, t) for a in steps(*acc) for t in steps(*thick)][:max_scenarios]


def scenario_grid(dated: DataFrame, acc: tuple[float, float, float], thick: tuple[float, float, float],
                  max_scenarios: int) -> DataFrame:
    """The first ``max_scenarios`` (acc, thick) pairs per writable entity.

    The pairs come from the parameters alone, so they are a literal array
    exploded per entity; no join is needed.
    """
    pairs = scenario_pairs(acc, thick, max_scenarios)
    grid = F.array(*[F.struct(F.lit(i + 1).alias("scenario"), F.lit(a).alias("acc"), F.lit(t).alias("thick"))
                     for i, (a, t) in enumerate(pairs)])
    return (dated.where(F.col("written"))
                 .select("id_entity", F.inline(grid))
                 .select("id_entity", F.col("scenario").cast("int"), F.col("acc").cast("double"),
                         F.col("thick").cast("double")))


def utc_timestamp(text: str) -> Column:
    """A timestamp given as UTC text without an offset, whatever the session's time zone."""
    return F.lit(f"{text}+00:00").cast("timestamp")


def entities_changed_since(dates: DataFrame, entities: DataFrame, cutoff: str) -> DataFrame:
    """Entities with clean dates or hiatuses entered strictly after ``cutoff``."""
    ts = utc_timestamp(cutoff)
    new_dates = (clean_dates(dates, entities, with_entered_at=True).where(F.col("entered_at") > ts)
                 .select("id_entity", "entered_at", F.lit(1).alias("_d"), F.lit(0).alias("_h")))
    new_breaks = (hiatus_depths(dates, entities, with_entered_at=True).where(F.col("entered_at") > ts)
                  .select("id_entity", "entered_at", F.lit(0).alias("_d"), F.lit(1).alias("_h")))
    return (new_dates.unionByName(new_breaks)
            .groupBy("id_entity")
            .agg(F.sum("_d").cast("long").alias("n_new_dates"),
                 F.sum("_h").cast("long").alias("n_new_hiatuses"),
                 F.max("entered_at").alias("last_entered_at"))
            .join(entities.select("id_entity", "entity_name"), "id_entity")
            .select("id_entity", "entity_name", "n_new_dates", "n_new_hiatuses", "last_entered_at"))


def merge_by_key(current: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Insert rows with new keys and replace rows whose key is present.

    Applying the same updates twice gives the same table.
    """
    return (current.join(updates.select(key), key, "left_anti")
                   .unionByName(updates.select(*current.columns)))


def dates_since(dates: DataFrame, entities: DataFrame, cutoff: str) -> DataFrame:
    """Clean dates whose row entered strictly after ``cutoff`` (a UTC timestamp)."""
    ts = utc_timestamp(cutoff)
    return clean_dates(dates.where(F.col("entered_at") > ts), entities, with_entered_at=True)


def dates_until(dates: DataFrame, entities: DataFrame, cutoff: str) -> DataFrame:
    """Clean dates whose row entered at or before ``cutoff``."""
    ts = utc_timestamp(cutoff)
    return clean_dates(dates.where(F.col("entered_at") <= ts), entities)

