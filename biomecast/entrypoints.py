"""One function per job, each taking a session and the folder of input tables.

Every function reads the tables it needs from ``base`` (a folder holding
``<table>.parquet``) and returns a DataFrame. Jobs that also write tables
take ``out_dir``; by default a fresh folder under the session's checkpoint
folder is used. The modern and fossil workflows of one session and folder
are kept, so jobs that share stages (profiles, thresholds, predictions)
compute them once; :func:`clear_cache` forgets them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from biomecast.constants import (
    BIOMES, COARSEN_FACTORS, MAX_SCENARIOS, SCENARIO_ACC, SCENARIO_THICK,
)
from biomecast.plans import (
    age_models, analogues, bayesian_ages, calibration, change, chronology, climate, cross_validation, date_calibration, evaluation,
    fossil, modern, past_maps, scenario_choice, slice_export, spatial, summaries, zones,
)
from biomecast.plans.model import BiomeModel, ModernWorkflow
from biomecast.plans.scoring import profiles_wide, scores_long
from biomecast.session import materialize, scratch_path
from biomecast.sources import age_model_files, csv_io
from biomecast.sources.delivered_csv import read_delivered
from biomecast.sources.tables import SCHEMAS, Tables
from biomecast.streaming import jobs as streams

# Cut-off of the incremental date jobs when none is given (UTC).
DEFAULT_CUTOFF = "2015-01-01 00:00:00"

_MODERN: dict[tuple[int, str], ModernWorkflow] = {}
_FOSSIL: dict[tuple[int, str], fossil.FossilWorkflow] = {}


def clear_cache() -> None:
    _MODERN.clear()
    _FOSSIL.clear()


def modern_workflow(spark: SparkSession, base: str) -> ModernWorkflow:
    key = (id(spark), base)
    if key not in _MODERN:
        t = Tables(spark, base)
        _MODERN[key] = ModernWorkflow(t.modern_meta, t.modern_counts)
    return _MODERN[key]


def fossil_workflow(spark: SparkSession, base: str) -> fossil.FossilWorkflow:
    key = (id(spark), base)
    if key not in _FOSSIL:
        t = Tables(spark, base)
        _FOSSIL[key] = fossil.FossilWorkflow(t.fossil_samples, t.fossil_entities, t.fossil_counts,
                                             lambda: modern_workflow(spark, base).model)
    return _FOSSIL[key]


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir or scratch_path(spark, name)


def _write_read(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the table read back under its schema."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# ---------------------------------------------------------------- modern data

def ingest_modern_counts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Long rows of recorded modern counts; count rows without metadata are reported."""
    t = Tables(spark, base)
    wide = t.modern_counts
    modern.orphan_count_rows(wide, t.modern_meta).write.mode("overwrite").parquet(
        f"{_out(spark, out_dir, 'ingest_modern_counts')}/orphan_counts")
    return modern.counts_to_long(wide)


def import_modern_csv(spark: SparkSession, meta_path: str, counts_path: str, out_dir: str | None = None) -> DataFrame:
    """Modern metadata and counts from delivered CSV files, as one row per sample and counted taxon.

    The joined table and the unreadable lines of each file are written.
    """
    out = _out(spark, out_dir, "import_modern_csv")
    declared = SCHEMAS["modern_meta"]
    meta, bad_meta = read_delivered(spark, meta_path, declared)
    counts, bad_counts = read_delivered(spark, counts_path, StructType([declared["id_sample"]]), DoubleType())
    bad_meta.write.mode("overwrite").parquet(f"{out}/unreadable_meta")
    bad_counts.write.mode("overwrite").parquet(f"{out}/unreadable_counts")
    kept = meta.select("id_sample", "id_site", "id_entity", "latitude", "longitude", "pnv", "mi", "map")
    return _write_read(kept.join(modern.counts_to_long(counts).hint("merge"), "id_sample"), f"{out}/modern")


def prepare_modern_counts(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).prepared


def hill_n2_diversity(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).diversity.select("id_sample", "pnv", "n2", "keep")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).split


def supported_taxa(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).supported


def training_percentages(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).train_pct


def test_percentages(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).test_pct


def train_biome_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Biome profiles; also writes them, the test percentages and samples per biome as CSV."""
    wf = modern_workflow(spark, base)
    out = _out(spark, out_dir, "train_biome_model")
    csv_io.write_csv(wf.profiles, f"{out}/profiles")
    csv_io.write_csv(wf.test_pct, f"{out}/test_percentages")
    csv_io.write_csv(summaries.samples_per_biome(wf.train_pct, wf.test_pct), f"{out}/samples_per_biome")
    return wf.profiles


def biome_profiles_wide(spark: SparkSession, base: str) -> DataFrame:
    return profiles_wide(modern_workflow(spark, base).profiles, BIOMES)


def test_biome_scores(spark: SparkSession, base: str) -> DataFrame:
    return scores_long(modern_workflow(spark, base).test_matrix.select(
        "id_sample", *[c for c in modern_workflow(spark, base).test_matrix.columns
                       if c[:2] in ("d_", "h_")]))


def best_test_biome(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).best.select("id_sample", "biome", "simi_score", "pnv")


def pair_scores(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).pairs


def roc_curves(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).curve.select(
        "biome", "paired_biome", "cutpoint", "tp", "fp", "sensitivity", "specificity", "youden")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).cutpoints.select("biome", "paired_biome", "auc")


def optimal_cutpoints(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).cutpoints.select(
        "biome", "paired_biome", "cutpoint", "sensitivity", "specificity")


def calibrate_analogue_thresholds(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Thresholds per biome; also writes the per-pair cutpoint table (with AUC) and thresholds."""
    wf = modern_workflow(spark, base)
    out = _out(spark, out_dir, "calibrate_analogue_thresholds")
    csv_io.write_csv(wf.cutpoints, f"{out}/cutpoints")
    csv_io.write_csv(wf.model.thresholds, f"{out}/thresholds")
    return wf.model.thresholds


def threshold_paired_biomes(spark: SparkSession, base: str) -> DataFrame:
    """Which paired biome is hardest to tell from each biome, and so sets its threshold."""
    return calibration.deciding_pairs(modern_workflow(spark, base).cutpoints).select(
        "biome", "paired_biome", "threshold1")


def accepted_test_predictions(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).accepted


def entity_biome_comparison(spark: SparkSession, base: str) -> DataFrame:
    return modern_workflow(spark, base).comparison


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_matrix(modern_workflow(spark, base).comparison)


def confusion_percent(spark: SparkSession, base: str) -> DataFrame:
    return evaluation.confusion_percent(confusion_matrix(spark, base))


def evaluate_modern_classification(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Accuracy and balanced accuracy; also writes the comparison and confusion tables."""
    wf = modern_workflow(spark, base)
    out = _out(spark, out_dir, "evaluate_modern_classification")
    comparison = materialize(wf.comparison)
    matrix = evaluation.confusion_matrix(comparison)
    csv_io.write_csv(comparison, f"{out}/comparison")
    csv_io.write_csv(matrix, f"{out}/confusion_counts")
    csv_io.write_csv(evaluation.confusion_percent(matrix), f"{out}/confusion_percent")
    return evaluation.accuracy_metrics(comparison)


def cross_validate_biome_model(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy on sites that neither trained the model nor set its thresholds, per fold."""
    wf = modern_workflow(spark, base)
    return cross_validation.fold_accuracy(wf.prepared, wf.diversity, wf.params)


def score_density_curves(spark: SparkSession, base: str) -> DataFrame:
    return summaries.score_density(modern_workflow(spark, base).pairs)


def hill_n2_histogram(spark: SparkSession, base: str) -> DataFrame:
    return summaries.n2_histogram(modern_workflow(spark, base).diversity)


def top_taxa_per_biome(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_taxa(modern_workflow(spark, base).profiles)


def top_taxa_boxplot_stats(spark: SparkSession, base: str) -> DataFrame:
    wf = modern_workflow(spark, base)
    return summaries.top_taxa_boxplots(summaries.top_taxa(wf.profiles), wf.train_pct)


def top_taxa_occurrence(spark: SparkSession, base: str) -> DataFrame:
    wf = modern_workflow(spark, base)
    return summaries.top_taxa_occurrence(summaries.top_taxa(wf.profiles), wf.train_pct)


def samples_per_biome(spark: SparkSession, base: str) -> DataFrame:
    wf = modern_workflow(spark, base)
    return summaries.samples_per_biome(wf.train_pct, wf.test_pct)


def null_audit(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return summaries.null_audit({"modern_meta": t.modern_meta, "modern_counts": t.modern_counts})


def pnv_label_audit(spark: SparkSession, base: str) -> DataFrame:
    return summaries.label_audit(Tables(spark, base).modern_meta)


def modern_counts_quarantine(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = _out(spark, out_dir, "modern_counts_quarantine")
    return _write_read(summaries.counts_quarantine(t.modern_counts, t.modern_meta), f"{out}/quarantine")


def percentages_wide_export(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Training percentages as one zero-filled column per vocabulary taxon, written as CSV."""
    wf = modern_workflow(spark, base)
    names = [r["name"] for r in wf.supported.select("name").distinct().collect()]
    wide = summaries.wide_percentages(wf.train_pct, ["id_sample", "id_entity", "pnv"], names)
    out = f"{_out(spark, out_dir, 'percentages_wide_export')}/training_percentages"
    csv_io.write_csv(wide, out)
    return csv_io.read_csv(spark, out, wide.schema)


def save_biome_model(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    path = f"{_out(spark, out_dir, 'save_biome_model')}/model"
    modern_workflow(spark, base).model.save(path)
    return BiomeModel.load(spark, path).as_table()


# ---------------------------------------------------------------- fossil data

def ingest_fossil_samples(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    fw = fossil_workflow(spark, base)
    fw.quarantined.write.mode("overwrite").parquet(
        f"{_out(spark, out_dir, 'ingest_fossil_samples')}/quarantine")
    return fw.parsed


def fossil_percentages(spark: SparkSession, base: str) -> DataFrame:
    return fossil_workflow(spark, base).percentages.select("id_sample", "id_entity", "age", "name", "percent")


def fossil_biome_scores(spark: SparkSession, base: str) -> DataFrame:
    m = fossil_workflow(spark, base).matrix
    return scores_long(m.select("id_sample", *[c for c in m.columns if c[:2] in ("d_", "h_")]))


def reconstruct_fossil_biomes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    fw = fossil_workflow(spark, base)
    out = _out(spark, out_dir, "reconstruct_fossil_biomes")
    fw.quarantined.write.mode("overwrite").parquet(f"{out}/quarantine")
    fw.predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    return fw.predictions


def nearest_modern_analogues(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The ``k`` modern samples most similar to each fossil sample."""
    wf = modern_workflow(spark, base)
    samples = wf.prepared.join(wf.diversity.where("keep").select("id_sample"), "id_sample", "left_semi")
    taxa = [c for c in wf.wide_counts.columns if c != "id_sample"]
    return analogues.nearest_analogues(fossil_workflow(spark, base).percentages, samples, taxa, k)


def reconstruct_fossil_climate(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Past moisture index and precipitation; the error on held-out modern samples is written."""
    wf = modern_workflow(spark, base)
    known = wf.split.hint("merge").join(wf.meta.select("id_sample", *climate.VARIABLES), "id_sample")
    rows = modern.percent_of_sample(wf.prepared).select("id_sample", "name", F.col("percent").alias("p"))
    model = climate.ClimateModel(materialize(rows), known)
    model.test_error().write.mode("overwrite").parquet(f"{_out(spark, out_dir, 'reconstruct_fossil_climate')}/test_error")
    fossils = fossil_workflow(spark, base).percentages.withColumnRenamed("percent", "p")
    return model.estimate(fossils, ["id_sample", "id_entity", "age"])


def vegetation_turnover(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Mean change in pollen composition between successive 500-year steps; each core's changes are written."""
    out = f"{_out(spark, out_dir, 'vegetation_turnover')}/core_changes"
    return change.mean_turnover(_write_read(change.composition_changes(fossil_workflow(spark, base).percentages), out))


def taxon_abundance_maps(spark: SparkSession, base: str) -> DataFrame:
    """Mean percentage of every taxon per grid cell and time slice."""
    return change.abundance_maps(fossil_workflow(spark, base).percentages)


def fossil_overlapping_bins(spark: SparkSession, base: str) -> DataFrame:
    return fossil.binned(fossil_workflow(spark, base).predictions)


def fossil_time_slices(spark: SparkSession, base: str) -> DataFrame:
    return fossil.sliced(fossil_workflow(spark, base).predictions)


def fossil_age_gaps(spark: SparkSession, base: str) -> DataFrame:
    return fossil.age_gaps(fossil_workflow(spark, base).predictions)


def fossil_mean_resolution(spark: SparkSession, base: str) -> DataFrame:
    return fossil.mean_resolution(fossil.age_gaps(fossil_workflow(spark, base).predictions))


def fossil_biome_share_by_bin(spark: SparkSession, base: str) -> DataFrame:
    return fossil.biome_share_by_bin(fossil.binned(fossil_workflow(spark, base).predictions))


def forest_share_without_nona(spark: SparkSession, base: str) -> DataFrame:
    return fossil.forest_share_without_nona(fossil.binned(fossil_workflow(spark, base).predictions))


def fossil_biome_trends(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    trends = fossil.biome_trends(fossil.binned(fossil_workflow(spark, base).predictions))
    out = f"{_out(spark, out_dir, 'fossil_biome_trends')}/trends"
    csv_io.write_csv(trends, out)
    return trends


def fossil_slice_maps(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Dominant biome per entity and slice; one map table per slice centre is written."""
    maps = fossil.dominant_biomes(fossil_workflow(spark, base).predictions)
    out = f"{_out(spark, out_dir, 'fossil_slice_maps')}/maps"
    return _write_read(maps, out, partition_by="centre")


def export_slice_maps(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """GeoJSON maps of the dominant biomes, one per slice; returns their cores as read back."""
    maps = materialize(fossil.dominant_biomes(fossil_workflow(spark, base).predictions))
    out = f"{_out(spark, out_dir, 'export_slice_maps')}/maps"
    slice_export.write_slice_maps(maps, spatial.clip_rings(Tables(spark, base).land_rings), out)
    return slice_export.read_slice_points(spark, out)


def gridded_past_biomes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Biome of the nearest core for every land cell and slice; one map table per slice is written."""
    maps = fossil.dominant_biomes(fossil_workflow(spark, base).predictions)
    cells = past_maps.land_cells(spark, Tables(spark, base).land_rings)
    out = f"{_out(spark, out_dir, 'gridded_past_biomes')}/maps"
    return _write_read(past_maps.nearest_core_maps(maps, cells), out, partition_by="centre")


def pollen_zones(spark: SparkSession, base: str) -> DataFrame:
    """Stretches of similar vegetation down each core."""
    samples = zones.packed_samples(fossil_workflow(spark, base).percentages, Tables(spark, base).fossil_samples)
    return zones.pollen_zones(samples)


def biome_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Where each entity's dominant biome changes from one millennial slice to the next."""
    return fossil.biome_transitions(fossil.dominant_biomes(fossil_workflow(spark, base).predictions))


def fossil_count_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return fossil.count_conflicts(Tables(spark, base).fossil_counts)


def fossil_classification_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Stream the fossil counts through the fixed model and read the upserted predictions."""
    t = Tables(spark, base)
    out = _out(spark, out_dir, "fossil_classification_stream")
    query = streams.start_fossil_classification(
        spark, t.stream_path("fossil_counts"), t.fossil_samples, t.fossil_entities,
        modern_workflow(spark, base).model, out)
    query.awaitTermination()
    return streams.fossil_predictions(spark, out)


def export_predictions_csv(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    preds = fossil_workflow(spark, base).predictions
    out = f"{_out(spark, out_dir, 'export_predictions_csv')}/predictions_csv"
    csv_io.write_csv(preds, out)
    back = csv_io.read_csv(spark, out, preds.schema)
    if csv_io.row_fingerprint(preds) != csv_io.row_fingerprint(back):
        raise ValueError("the CSV export does not read back to the written rows")
    return back


def map_overlay_points(spark: SparkSession, base: str) -> DataFrame:
    wf = modern_workflow(spark, base)
    return summaries.overlay_points(wf.split, Tables(spark, base).modern_meta,
                                    fossil_workflow(spark, base).predictions)


def dataset_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return summaries.dataset_counts(modern_workflow(spark, base).prepared,
                                    fossil_workflow(spark, base).percentages)


# ---------------------------------------------------------------- dating and age models

def _dates(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t.core_dates, t.fossil_entities, t.fossil_samples


def clean_core_dates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    dates, entities, _ = _dates(spark, base)
    out = f"{_out(spark, out_dir, 'clean_core_dates')}/clean_dates"
    return _write_read(chronology.clean_dates(dates, entities), out)


def calibrate_core_dates(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Calendar age and 95% range of every clean date."""
    dates, entities, _ = _dates(spark, base)
    out = f"{_out(spark, out_dir, 'calibrate_core_dates')}/dates"
    return _write_read(date_calibration.calibrated_dates(chronology.clean_dates(dates, entities)), out)


def calibrated_only_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dating rows that only have a calibrated age, as further ages for their cores."""
    dates, entities, _ = _dates(spark, base)
    return chronology.calibrated_only_dates(dates, entities)


def calibration_curve_codes(spark: SparkSession, base: str) -> DataFrame:
    dates, entities, _ = _dates(spark, base)
    return chronology.calibration_codes(dates, entities)


def hiatus_depths(spark: SparkSession, base: str) -> DataFrame:
    dates, entities, _ = _dates(spark, base)
    return chronology.hiatus_depths(dates, entities)


def clean_entity_names(spark: SparkSession, base: str) -> DataFrame:
    return chronology.entity_names(Tables(spark, base).fossil_entities)


def numbered_sample_depths(spark: SparkSession, base: str) -> DataFrame:
    _, entities, samples = _dates(spark, base)
    return chronology.numbered_depths(samples, entities)


def _age_inputs(spark: SparkSession, base: str):
    dates, entities, samples = _dates(spark, base)
    clean = materialize(chronology.clean_dates(dates, entities))
    breaks = materialize(chronology.hiatus_depths(dates, entities))
    numbered = materialize(chronology.numbered_depths(samples, entities))
    summary = chronology.age_model_summary(entities, clean, numbered, breaks)
    return entities, clean, breaks, numbered, summary


def interpolated_sample_ages(spark: SparkSession, base: str) -> DataFrame:
    _, clean, breaks, numbered, _ = _age_inputs(spark, base)
    return chronology.interpolated_ages(numbered, clean, breaks)


def fossil_age_model_ages(spark: SparkSession, base: str) -> DataFrame:
    """Every fossil sample's age, interpolated from the core's calibrated dates where the table has none."""
    dates, entities, samples = _dates(spark, base)
    model_ages = chronology.interpolated_ages(
        materialize(chronology.numbered_depths(samples, entities)),
        chronology.calibrated_dates(dates, entities), chronology.hiatus_depths(dates, entities))
    return chronology.sample_ages_with_model(samples, model_ages)


def fossil_model_age_biomes(spark: SparkSession, base: str) -> DataFrame:
    """Fossil reconstruction on table ages filled from the age model, with the age's source.

    Samples with a numeric table age keep their predictions from
    :func:`reconstruct_fossil_biomes`; only samples that the table leaves
    undated are classified here, at their interpolated age.
    """
    t = Tables(spark, base)
    filled = fossil_age_model_ages(spark, base).where(F.col("age_source") == "model")
    newly_dated = fossil.FossilWorkflow(t.fossil_samples, t.fossil_entities, t.fossil_counts,
                                        lambda: modern_workflow(spark, base).model, ages=materialize(filled))
    return (fossil_workflow(spark, base).predictions.withColumn("age_source", F.lit("table"))
            .unionByName(newly_dated.predictions.withColumn("age_source", F.lit("model"))))


def prepare_age_model_inputs(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Per-entity summary; writes each writable entity's inputs under its clean name."""
    _, clean, breaks, numbered, summary = _age_inputs(spark, base)
    summary = materialize(summary)
    age_model_files.write_age_model_inputs(summary, clean, numbered, breaks,
                                           f"{_out(spark, out_dir, 'prepare_age_model_inputs')}/inputs")
    return summary


def age_model_scenarios(spark: SparkSession, base: str) -> DataFrame:
    """Parameter grid of the age-depth models of every entity that can be written."""
    dates, entities, _ = _dates(spark, base)
    dated = chronology.dated_entities(entities, chronology.clean_dates(dates, entities))
    return chronology.scenario_grid(dated, SCENARIO_ACC, SCENARIO_THICK, MAX_SCENARIOS)


def choose_age_model_scenarios(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """The accumulation rate and section thickness that best predict each core's left-out dates.

    The sample ages under each core's chosen scenario are written.
    """
    dates, entities, samples = _dates(spark, base)
    clean = materialize(chronology.clean_dates(dates, entities))
    wanted = chronology.dated_entities(entities, clean).where("written")
    scenarios = chronology.scenario_pairs(SCENARIO_ACC, SCENARIO_THICK, MAX_SCENARIOS)
    chosen = materialize(scenario_choice.chosen_scenarios(wanted, clean, scenarios))
    depths = samples.select("id_entity", "id_sample", F.col("depth_cm").alias("depth"))
    scenario_choice.ages_at(depths, chosen).write.mode("overwrite").parquet(
        f"{_out(spark, out_dir, 'choose_age_model_scenarios')}/sample_ages")
    return chosen.drop("top", "boundary_ages")


def run_age_models(spark: SparkSession, base: str) -> DataFrame:
    """Linear age model run on every writable entity, with a status per entity."""
    _, clean, breaks, numbered, summary = _age_inputs(spark, base)
    return age_models.run_per_entity(clean, breaks, numbered, summary.where(F.col("written")))


def bayesian_age_models(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Age and 95% range of every sample depth, from all dates and hiatuses of its core."""
    dates, entities, samples = _dates(spark, base)
    depths = (samples.join(entities, "id_entity", "left_semi")
                     .select("id_entity", "id_sample", F.col("depth_cm").alias("depth")))
    ages = bayesian_ages.sample_ages(depths, chronology.clean_dates(dates, entities), chronology.hiatus_depths(dates, entities))
    return _write_read(ages, f"{_out(spark, out_dir, 'bayesian_age_models')}/ages")


def age_model_readiness(spark: SparkSession, base: str) -> DataFrame:
    entities, clean, breaks, numbered, _ = _age_inputs(spark, base)
    return chronology.readiness(entities, clean, numbered, breaks)


def core_dates_since(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    dates, entities, _ = _dates(spark, base)
    return chronology.dates_since(dates, entities, cutoff)


def merge_clean_core_dates(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                           out_dir: str | None = None) -> DataFrame:
    """Build the clean table as of ``cutoff``, merge later rows by id_date, twice."""
    dates, entities, _ = _dates(spark, base)
    out = _out(spark, out_dir, "merge_clean_core_dates")
    current = _write_read(chronology.dates_until(dates, entities, cutoff), f"{out}/v0")
    updates = chronology.dates_since(dates, entities, cutoff).drop("entered_at")
    for version in (1, 2):
        current = _write_read(chronology.merge_by_key(current, updates, "id_date"), f"{out}/v{version}")
    return current


def entities_to_remodel(spark: SparkSession, base: str, cutoff: str = DEFAULT_CUTOFF,
                        out_dir: str | None = None) -> DataFrame:
    """Entities changed after ``cutoff``; their age-model inputs are rewritten."""
    dates, entities, samples = _dates(spark, base)
    changed = materialize(chronology.entities_changed_since(dates, entities, cutoff))
    ids = changed.select("id_entity")
    clean = materialize(chronology.clean_dates(dates, entities))
    # Which clean names collide depends on all dated entities; the rest is only prepared for the changed ones.
    summary = materialize(chronology.dated_entities(entities, clean).join(ids, "id_entity", "left_semi"))
    numbered = chronology.numbered_depths(samples.join(ids, "id_entity", "left_semi"), entities)
    age_model_files.write_age_model_inputs(
        summary, clean, numbered, chronology.hiatus_depths(dates, entities),
        f"{_out(spark, out_dir, 'entities_to_remodel')}/inputs", rewrite=True)
    return changed


def core_dates_rejects(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    dates, entities, _ = _dates(spark, base)
    out = f"{_out(spark, out_dir, 'core_dates_rejects')}/rejects"
    return _write_read(chronology.rejected_dates(dates, entities), out)


def dating_status_stream(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = _out(spark, out_dir, "dating_status_stream")
    streams.start_dating_status(spark, t.stream_path("core_dates"), t.fossil_entities, out).awaitTermination()
    return streams.dating_status(spark, out)


# ---------------------------------------------------------------- raster and polygons

def _cells(spark: SparkSession, base: str) -> DataFrame:
    return spatial.cell_points(Tables(spark, base).biome_tiles)


def raster_cell_points(spark: SparkSession, base: str) -> DataFrame:
    return _cells(spark, base).select(*spatial.CELL_COLUMNS)


def raster_crop(spark: SparkSession, base: str) -> DataFrame:
    bounds = spatial.vertex_bounds(Tables(spark, base).land_rings)
    return spatial.crop_to_bounds(_cells(spark, base), bounds).select(*spatial.CELL_COLUMNS)


def clip_land_polygons(spark: SparkSession, base: str) -> DataFrame:
    return spatial.clip_rings(Tables(spark, base).land_rings)


def raster_land_mask(spark: SparkSession, base: str) -> DataFrame:
    return spatial.land_mask(_cells(spark, base), Tables(spark, base).land_rings).select(*spatial.CELL_COLUMNS)


def raster_display_classes(spark: SparkSession, base: str) -> DataFrame:
    return spatial.display_classes(_cells(spark, base))


def raster_named_codes(spark: SparkSession, base: str) -> DataFrame:
    return spatial.named_cells(_cells(spark, base), Tables(spark, base).biome_legend)


def raster_coarsen(spark: SparkSession, base: str) -> DataFrame:
    return spatial.coarsen(_cells(spark, base), COARSEN_FACTORS)


def raster_code_counts(spark: SparkSession, base: str) -> DataFrame:
    return spatial.code_counts(_cells(spark, base), Tables(spark, base).biome_legend)


def biome_map_agreement(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Raster code and label under each modern sample; the share of agreeing samples per biome is written."""
    t, split = Tables(spark, base), modern_workflow(spark, base).split
    positions = t.modern_meta.select("id_sample", "longitude", "latitude").join(split, "id_sample", "left_semi")
    agreement = materialize(spatial.map_agreement(split, spatial.codes_at_points(positions, t.biome_tiles), t.biome_legend))
    spatial.agreement_by_biome(agreement).write.mode("overwrite").parquet(
        f"{_out(spark, out_dir, 'biome_map_agreement')}/by_biome")
    return agreement


def raster_biome_layers(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Named land cells inside the polygons' extent; written for mapping."""
    t = Tables(spark, base)
    rings = t.land_rings
    cropped = spatial.crop_to_bounds(_cells(spark, base), spatial.vertex_bounds(rings))
    layers = (spatial.named_cells(spatial.land_mask(cropped, rings), t.biome_legend)
              .select("gx", "gy", "x", "y", "code", "label"))
    out = f"{_out(spark, out_dir, 'raster_biome_layers')}/cells"
    return _write_read(layers, out)
