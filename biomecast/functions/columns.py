"""Column expressions shared by the jobs: parsing, recoding and arithmetic.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from biomecast.constants import LABEL_TO_CODE, SCORE_DIGITS

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Surrounding white space is removed first.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_blanks(col: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def decimal_number(col: Column) -> Column:
    """Text read as a decimal number, null when it is not one."""
    text = strip_blanks(col)
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def null_codes(col: Column, codes: Iterable[float]) -> Column:
    """Null out missing-value sentinel codes."""
    return F.when(~col.isin(*codes), col)


def contains_any(col: Column, pattern: str) -> Column:
    """Case-sensitive, unanchored regular-expression match; null text never matches."""
    return F.coalesce(col.rlike(pattern), F.lit(False))


def recode_label(col: Column, mapping: Mapping[str, str] = LABEL_TO_CODE) -> Column:
    """Exact-match recoding of source labels to codes; other text passes through."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def code_of_label(col: Column, mapping: Mapping[str, str] = LABEL_TO_CODE) -> Column:
    """The code a label maps to, null for labels outside the mapping."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.try_element_at(lookup, col)


def round_score(col: Column, digits: int = SCORE_DIGITS) -> Column:
    """Round half to even, the way scores are compared everywhere."""
    return F.bround(col, digits)


def strictly_inside(lon: Column, lat: Column, region: Mapping[str, float]) -> Column:
    """Point strictly inside a box; a null coordinate is outside."""
    return ((lon > region["lon_min"]) & (lon < region["lon_max"])
            & (lat > region["lat_min"]) & (lat < region["lat_max"]))
