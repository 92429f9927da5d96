"""Range joins of numeric ages to sliding bins and to spaced time slices.

A plain range condition between rows and a bin table would plan as a
nested-loop join. Instead each row computes the few bin indices that can
hold it, explodes them, and keeps those that pass the exact bounds: the work
is linear in the rows and needs no bin table at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biomecast.constants import (
    BIN_FIRST, BIN_LAST, BIN_STEP, BIN_WIDTH, SLICE_FIRST, SLICE_HALF_WIDTH, SLICE_LAST, SLICE_STEP,
)


def overlapping_bins(df: DataFrame, age: str = "age", width: float = BIN_WIDTH,
                     step: float = BIN_STEP, first: float = BIN_FIRST, last: float = BIN_LAST,
                     out: str = "bincentre") -> DataFrame:
    """One row per row and bin centre ``c`` in ``first..last`` by ``step`` with
    ``c - width/2 <= age < c + width/2``. Rows outside every bin give nothing.
    """
    half = width / 2.0
    n_bins = int(round((last - first) / step))
    a = F.col(age)
    lo = F.greatest(F.floor((a - first - half) / step), F.lit(0))
    hi = F.least(F.floor((a - first + half) / step) + 1, F.lit(n_bins))
    centre = F.lit(first) + F.col("_i").cast("double") * F.lit(step)
    return (df.where(a.isNotNull())
              .withColumn("_lo", lo.cast("int")).withColumn("_hi", hi.cast("int"))
              .where(F.col("_lo") <= F.col("_hi"))
              .withColumn("_i", F.explode(F.sequence("_lo", "_hi")))
              .withColumn(out, centre)
              .where((F.col(out) - half <= a) & (a < F.col(out) + half))
              .drop("_lo", "_hi", "_i"))


def time_slices(df: DataFrame, age: str = "age", step: float = SLICE_STEP,
                half_width: float = SLICE_HALF_WIDTH, first: float = SLICE_FIRST,
                last: float = SLICE_LAST, out: str = "centre") -> DataFrame:
    """The slice centre ``c`` in ``first..last`` by ``step`` with
    ``c - half_width <= age <= c + half_width``, for rows inside a slice.
    """
    n = int(round((last - first) / step))
    a = F.col(age)
    idx = F.round((a - first) / step).cast("int")
    centre = F.lit(first) + F.col("_i").cast("double") * F.lit(step)
    return (df.where(a.isNotNull())
              .withColumn("_i", idx)
              .where((F.col("_i") >= 0) & (F.col("_i") <= n))
              .withColumn(out, centre)
              .where((F.col(out) - half_width <= a) & (a <= F.col(out) + half_width))
              .drop("_i"))
