"""Header cleaning for tables read from text files."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame


def snake_case(name: str) -> str:
    """Lower-case ASCII snake case: accents folded, runs of other characters to '_'."""
    folded = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    spaced = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", folded)
    out = re.sub(r"[^A-Za-z0-9]+", "_", spaced).strip("_").lower()
    if not out:
        out = "x"
    if out[0].isdigit():
        out = "x" + out
    return out


def unique_names(names: list[str]) -> list[str]:
    """Cleaned names, with repeats numbered ``_2``, ``_3``, ... in order of appearance."""
    seen: dict[str, int] = {}
    out = []
    for raw in names:
        base = snake_case(raw)
        seen[base] = seen.get(base, 0) + 1
        out.append(base if seen[base] == 1 else f"{base}_{seen[base]}")
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column to unique snake case (a metadata-only change)."""
    return df.toDF(*unique_names(df.columns))
