"""Run a caller's age-depth model on every entity, isolating failures.

Dates (with hiatus rows marked) and sample depths are co-grouped by entity
and handed to the model as pandas frames on the executors. A model that
raises gives a single 'failed' row with the error message and the other
entities go on. This is the one place where Python runs per group: the
model is arbitrary caller code.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESULT_SCHEMA = ("id_entity long, id int, depth double, age double, status string, message string")

# A model maps (dates, depths) of one entity to ages. ``dates`` has columns
# depth, age, error, cc, is_hiatus; ``depths`` has id, depth. It returns a
# frame with columns id and age.
AgeModel = Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]


def linear_age_model(dates: pd.DataFrame, depths: pd.DataFrame) -> pd.DataFrame:
    """Example model: straight lines through the mean age at each dated depth.

    Raises when fewer than two dated depths exist, and gives no age outside
    the dated range or across a hiatus.
    """
    usable = dates[(~dates["is_hiatus"]) & dates["depth"].notna() & dates["age"].notna()]
    points = usable.groupby("depth", as_index=False)["age"].mean().sort_values("depth")
    if len(points) < 2:
        raise ValueError(f"needs two dated depths, found {len(points)}")
    breaks = np.sort(dates.loc[dates["is_hiatus"] & dates["depth"].notna(), "depth"].to_numpy())
    d = depths["depth"].to_numpy(dtype=float)
    px, py = points["depth"].to_numpy(), points["age"].to_numpy()
    ages = np.interp(d, px, py, left=np.nan, right=np.nan)
    if len(breaks):
        seg_sample = np.searchsorted(breaks, d, side="right")
        lo = np.searchsorted(px, d, side="right") - 1
        hi = np.searchsorted(px, d, side="left")
        lo_seg = np.searchsorted(breaks, px[np.clip(lo, 0, len(px) - 1)], side="right")
        hi_seg = np.searchsorted(breaks, px[np.clip(hi, 0, len(px) - 1)], side="right")
        crosses = ((lo >= 0) & (lo_seg != seg_sample)) | ((hi < len(px)) & (hi_seg != seg_sample))
        exact = np.isin(d, px)
        ages = np.where(crosses & ~exact, np.nan, ages)
    return pd.DataFrame({"id": depths["id"].to_numpy(), "age": ages})


def _runner(model: AgeModel):
    def run(key, dates: pd.DataFrame, depths: pd.DataFrame) -> pd.DataFrame:
        entity = int(key[0])
        try:
            result = model(dates.drop(columns=["id_entity"]), depths.drop(columns=["id_entity"]))
            merged = depths[["id", "depth"]].merge(result[["id", "age"]], on="id", how="left")
            if merged.empty:  # an entity without samples still has a status
                return pd.DataFrame({"id_entity": [entity], "id": [None], "depth": [None], "age": [None],
                                     "status": ["ok"], "message": [None]})
            return pd.DataFrame({"id_entity": entity, "id": merged["id"].astype("int32"),
                                 "depth": merged["depth"].astype(float),
                                 "age": merged["age"].astype(float), "status": "ok", "message": None})
        except Exception as exc:  # the model is caller code; any failure is recorded
            return pd.DataFrame({"id_entity": [entity], "id": [None], "depth": [None], "age": [None],
                                 "status": ["failed"], "message": [f"{type(exc).__name__}: {exc}"]})
    return run


def run_per_entity(clean: DataFrame, hiatuses: DataFrame, numbered: DataFrame,
                   entity_ids: DataFrame, model: AgeModel = linear_age_model) -> DataFrame:
    """Ages per sample depth from ``model``, with a status row per entity.

    ``entity_ids`` selects the entities to run (for example the writable ones).
    """
    ids = entity_ids.select("id_entity")
    dates = (clean.select("id_entity", "depth", "age", "error", "cc", F.lit(False).alias("is_hiatus"))
                  .unionByName(hiatuses.select("id_entity", "depth", F.lit(None).cast("double").alias("age"),
                                               F.lit(None).cast("double").alias("error"),
                                               F.lit(None).cast("int").alias("cc"),
                                               F.lit(True).alias("is_hiatus")))
                  .join(ids, "id_entity", "left_semi"))
    depths = numbered.select("id_entity", "id", "depth").join(ids, "id_entity", "left_semi")
    return (dates.groupBy("id_entity").cogroup(depths.groupBy("id_entity"))
                 .applyInPandas(_runner(model), RESULT_SCHEMA))


def run_status(results: DataFrame) -> DataFrame:
    """One row per entity: status, message and number of ages produced."""
    return results.groupBy("id_entity").agg(
        F.first("status").alias("status"), F.first("message", ignorenulls=True).alias("message"),
        F.count("age").alias("n_ages"))
