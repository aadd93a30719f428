"""Rankings that do not funnel a whole table through one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import materialize



def dense_rank_desc(df: DataFrame, value: str, rank: str = "rank") -> DataFrame:
    """Add ``rank``: 1 for the largest ``value``, ties sharing a rank.

    A global ``dense_rank`` window would sort every row in one task. Here
    only the distinct values are ranked (a set far smaller than the rows:
    n distinct counts need a total of at least n(n+1)/2), and the ranks are
    joined back (adaptive execution broadcasts them once their size is known).
    The input is materialised first, since it is read twice.
    """
    df = materialize(df)
    levels = df.select(value).distinct()
    ranked = levels.select(
        value, F.dense_rank().over(Window.orderBy(F.col(value).desc())).cast("int").alias(rank)
    )
    return df.join(ranked, value)


def top_n(df: DataFrame, n: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with their position 1..n in ``rank``.

    ``orderBy().limit()`` is planned as a top-k: each task keeps its best
    ``n`` rows and only those are merged and numbered.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank), *df.columns
    )
