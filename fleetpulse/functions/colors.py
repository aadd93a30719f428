"""Color families used by the alert metrics.

A color name counts as black, white or silver after trimming ASCII spaces
(U+0020 only) at both ends and lower-casing. Tabs and no-break spaces are
kept, so such spellings fall into 'other'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Normalised names that count as silver.
SILVER_NAMES = ("gray", "grey", "silver")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_name(name: str | Column) -> Column:
    """Catalogue text compared loosely: U+0020 spaces trimmed, lower case."""
    # Spark's trim removes only U+0020 spaces; lower applies Unicode case rules.
    return F.lower(F.trim(_col(name)))


def normalize_color(name: str | Column = "color_name") -> Column:
    return normalize_name(name)


def is_silver(name: str | Column = "color_name") -> Column:
    """True for the silver family; false (never null) for null names."""
    return F.coalesce(normalize_color(name).isin(*SILVER_NAMES), F.lit(False))


def color_family(name: str | Column = "color_name") -> Column:
    norm = normalize_color(name)
    return (
        F.when(norm == "black", F.lit("black"))
        .when(norm == "white", F.lit("white"))
        .when(norm.isin(*SILVER_NAMES), F.lit("silver"))
        .otherwise(F.lit("other"))
    )
