"""One plan for all folds gives what one model per fold gives."""

import hashlib

import pytest
from pyspark.sql import functions as F

from biomecast import entrypoints as ep
from biomecast.plans import cross_validation, evaluation, modern
from biomecast.plans.model import ModernWorkflow
from biomecast.plans.scoring import score_matrix
from biomecast.sources.tables import Tables


def test_no_site_has_two_roles_in_a_fold(spark):
    samples = spark.range(400).select(F.col("id").alias("id_sample"), (F.col("id") % 90).alias("id_site"))
    rows = cross_validation.fold_roles(samples).collect()
    assert len(rows) == 2000
    roles = {}
    for r in rows:
        own = int(hashlib.md5(f"254:{r.id_sample % 90}".encode()).hexdigest()[:8], 16) % 5
        assert r.role == {0: "evaluation", 4: "training", 1: "calibration"}.get((own - r.fold) % 5, "training")
        roles.setdefault((r.fold, r.id_sample % 90), set()).add(r.role)
    assert all(len(r) == 1 for r in roles.values())


def test_folds_match_separate_models(spark, data_dir):
    base = f"{data_dir}/sf0.001"
    got = {r.fold: r for r in ep.cross_validate_biome_model(spark, base).collect()}
    assert sorted(got) == [0, 1, 2, 3, 4]
    t, shared = Tables(spark, base), ep.modern_workflow(spark, base)
    sites = t.modern_meta.join(shared.diversity.where("keep"), "id_sample", "left_semi")
    roles = cross_validation.fold_roles(sites)
    for fold in (0, 3):
        wf = ModernWorkflow(t.modern_meta, t.modern_counts)
        wf.prepared = shared.prepared
        mine = roles.where(F.col("fold") == fold)
        wf.split = mine.select("id_sample", F.when(F.col("role") == "calibration", "test").when(F.col("role") == "training", "training")
                               .otherwise("left out").alias("role"))
        held_out = modern.percent_of_sample(modern.rows_of_role(shared.prepared, mine, "evaluation"))
        matrix = score_matrix(held_out, wf.profiles, evaluation.TEST_KEYS)
        accepted = evaluation.accepted_predictions(evaluation.best_test_biomes(matrix), wf.thresholds)
        want = evaluation.accuracy_metrics(evaluation.entity_comparison(matrix, accepted)).first()
        assert (got[fold].n_entities, got[fold].accuracy, got[fold].balanced_accuracy) == (
            want.n_entities, pytest.approx(want.accuracy), pytest.approx(want.balanced_accuracy))


def test_folds_without_samples_have_rows(spark, data_dir):
    wf = ep.modern_workflow(spark, f"{data_dir}/sf0.001")
    rows = cross_validation.fold_accuracy(wf.prepared.limit(0), wf.diversity, wf.params).collect()
    assert sorted(map(tuple, rows)) == [(f, 0, None, None) for f in range(5)]
