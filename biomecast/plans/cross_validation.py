"""Cross-validation of the biome model over sites.

Every site falls into one fold. For each fold a model of its own is trained,
calibrated and evaluated on three separate groups of sites. All folds run in
one plan: the fold is a further key of every aggregation, so the work is that
of one model on as many copies of the sample rows as there are folds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biomecast.operators import roc
from biomecast.plans import calibration, evaluation, modern
from biomecast.plans.model import ModelParams
from biomecast.plans.scoring import best_biomes, score_matrix
from biomecast.session import materialize

BY = ["fold"]


def site_fold(n_folds: int, seed: int) -> Column:
    """The fold of a sample's site, from a digest of ``'<seed>:<id_site>'``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col("id_site").cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("long"), F.lit(n_folds)).cast("int")


def fold_roles(samples: DataFrame, n_folds: int = 5, seed: int = 254) -> DataFrame:
    """``(id_sample, fold, role)``: what each sample does in each fold's model.

    Its own fold evaluates it, the fold before that calibrates with it, and all
    others train with it.
    """
    own = F.col("_own")
    role = (F.when(own == F.col("fold"), "evaluation")
             .when(own == (F.col("fold") + 1) % n_folds, "calibration").otherwise("training"))
    return (samples.select("id_sample", site_fold(n_folds, seed).alias("_own"))
                   .withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))))
                   .select("id_sample", "fold", role.alias("role")))


def fold_accuracy(prepared: DataFrame, diversity: DataFrame, params: ModelParams, n_folds: int = 5) -> DataFrame:
    """``fold``, ``n_entities``, ``accuracy`` and ``balanced_accuracy`` of each fold's model.

    A fold without a compared entity has 0 entities and null accuracies.
    """
    kept = diversity.where("keep").select("id_sample")
    sites = prepared.select("id_sample", "id_site").distinct().hint("merge").join(kept, "id_sample", "left_semi")
    # Every sample has a row per fold here: too many to broadcast.
    rows = materialize(prepared.drop("latitude", "longitude", "id_site").hint("merge").join(fold_roles(sites, n_folds, params.split_seed), "id_sample"))

    training = rows.where("role = 'training'")
    supported = materialize(modern.taxa_with_support(training, params.support_minimum, BY))
    held = training.join(supported.select("fold", "pnv", "name"), ["fold", "pnv", "name"], "left_semi")
    profiles = materialize(modern.biome_profiles(materialize(modern.percent_of_sample(held, by=BY)), supported, BY))

    scored = modern.percent_of_sample(rows.where("role <> 'training'"), by=BY)
    keys = ["fold", "role", *evaluation.TEST_KEYS]
    matrix = materialize(score_matrix(scored, profiles, keys, params.biomes, params.epsilon, params.scale, BY))
    pairs = calibration.pair_scores(matrix.where("role = 'calibration'"), params.biomes, BY)
    pair = [*BY, *calibration.PAIR]
    curve = materialize(roc.roc_curve_from_counts(materialize(roc.score_counts(pairs, pair)), pair))
    thresholds = materialize(calibration.thresholds_from_cutpoints(roc.optimal_cutpoints(curve, pair), BY))

    evaluated = matrix.where("role = 'evaluation'")
    accepted = evaluation.accepted_predictions(best_biomes(evaluated, keys, params.biomes), thresholds, BY)
    metrics = evaluation.accuracy_metrics(evaluation.entity_comparison(evaluated, accepted, BY), BY)
    folds = prepared.sparkSession.range(n_folds).select(F.col("id").cast("int").alias("fold"))
    return folds.join(metrics, "fold", "left").select(
        "fold", F.coalesce("n_entities", F.lit(0)).cast("long").alias("n_entities"), "accuracy", "balanced_accuracy")
