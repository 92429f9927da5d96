"""Past climate from pollen by weighted averaging.

A taxon's optimum is the mean climate of the training samples that hold it,
weighted by its percentage there. A sample's raw estimate is the mean optimum
of its taxa, weighted the same way. Averaging twice pulls estimates towards the
mean, so a least-squares line through the training samples stretches them back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from biomecast.session import materialize

VARIABLES = ("mi", "map")


def taxon_optima(training: DataFrame, variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """``name`` and one optimum ``u_<variable>`` per taxon; null where no training sample has the variable.

    ``training`` holds ``name``, ``p`` and the variables, null where unknown.
    """
    def mean(v: str):
        return F.try_divide(F.sum(F.col("p") * F.col(v)), F.sum(F.when(F.col(v).isNotNull(), F.col("p"))))
    return training.groupBy("name").agg(*[mean(v).alias(f"u_{v}") for v in variables])


def raw_estimates(rows: DataFrame, optima: DataFrame, keys: list[str], variables: tuple[str, ...] = VARIABLES) -> DataFrame:
    """``x_<variable>`` per sample of ``rows`` (``keys``, ``name``, ``p``); null without a taxon that has an optimum."""
    def mean(v: str):
        weight = F.sum(F.when(F.col(f"u_{v}").isNotNull(), F.col("p")))
        return F.when(weight != 0, F.sum(F.col("p") * F.col(f"u_{v}")) / weight)
    # One row per taxon: bounded by the taxon columns of the modern table.
    return (rows.join(F.broadcast(optima), "name", "left").groupBy(*keys).agg(*[mean(v).alias(f"x_{v}") for v in variables]))


def fitted_lines(samples: DataFrame, variables: tuple[str, ...] = VARIABLES) -> Row:
    """The least-squares line ``a_<v> + b_<v> * x`` of each variable; null where all ``x`` are equal."""
    sums = []
    for v in variables:
        x = F.when(F.col(v).isNotNull(), F.col(f"x_{v}"))
        # Equal estimates may differ in their last digits.
        spread = F.max(x) - F.min(x) > 1e-12 * F.greatest(F.abs(F.max(x)), F.abs(F.min(x)))
        slope = F.when(spread, F.regr_slope(F.col(v), x))
        sums += [slope.alias(f"b_{v}"), F.avg(F.when(x.isNotNull(), F.col(v))).alias(f"_y_{v}"), F.avg(x).alias(f"_x_{v}")]
    return samples.agg(*sums).select(*[c for v in variables for c in (
        F.col(f"b_{v}"), (F.col(f"_y_{v}") - F.col(f"b_{v}") * F.col(f"_x_{v}")).alias(f"a_{v}"))]).first()


class ClimateModel:
    """Optima and lines fitted on modern training samples.

    ``rows`` holds ``(id_sample, name, p)`` of all modern samples, ``climate``
    each sample's variables and its ``role`` ('training' or 'test').
    """

    def __init__(self, rows: DataFrame, climate: DataFrame, variables: tuple[str, ...] = VARIABLES):
        self.variables = variables
        known = [F.when(~F.isnan(F.col(v)), F.col(v)).alias(v) for v in variables]
        self.climate = climate.select("id_sample", "role", *known)
        self.rows = rows
        training = rows.hint("merge").join(self.climate.where("role = 'training'"), "id_sample")
        self.optima = materialize(taxon_optima(training, variables))
        self.lines = fitted_lines(raw_estimates(training, self.optima, ["id_sample", *variables], variables), variables)

    def estimate(self, rows: DataFrame, keys: list[str]) -> DataFrame:
        """Final estimate of each variable for the samples of ``rows`` (``keys``, ``name``, ``p``)."""
        final = [(F.lit(self.lines[f"a_{v}"]) + F.lit(self.lines[f"b_{v}"]) * F.col(f"x_{v}")).cast("double").alias(v) for v in self.variables]
        return raw_estimates(rows, self.optima, keys, self.variables).select(*keys, *final)

    def test_error(self) -> DataFrame:
        """Root mean square error of each variable over the test samples: ``variable``, ``n_samples``, ``rmse``."""
        truth = self.climate.where("role = 'test'").select("id_sample", *[F.col(v).alias(f"true_{v}") for v in self.variables])
        both = self.estimate(self.rows.hint("merge").join(truth, "id_sample", "left_semi"), ["id_sample"]).hint("merge").join(truth, "id_sample")
        gaps = F.inline(F.array(*[F.struct(F.lit(v).alias("variable"), (F.col(v) - F.col(f"true_{v}")).alias("gap"))
                                  for v in self.variables]))
        return both.select(gaps).groupBy("variable").agg(F.count("gap").alias("n_samples"), F.sqrt(F.avg(F.col("gap") * F.col("gap"))).alias("rmse"))
