"""Mix the sources of a corpus to target weights by repeating and thinning documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.llm.text import word_count

WEIGHTS = (5.0, 2.0, 1.0)


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    growth: float = 1.5,
    max_rate: float = 2.0,
) -> DataFrame:
    """Words to take from each source; ``sizes`` has one row (source, source_size) per source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``growth`` times all words by weight. No source gives more than
    ``max_rate`` times its own words: what is above goes to the others, by
    weight. With sources ordered by limit over weight, the common level (words
    per unit of weight) is the largest one that follows from taking any first
    part of them at their limits, so no repeated rounds are needed.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    ranked = sizes.withColumn(
        "_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)
    ).withColumn("_limit", F.col("source_size") * F.lit(float(max_rate)))
    fill = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = (
        F.sum("source_size").over(everything) * F.lit(float(growth))
        - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    )
    level = ranked.withColumn("_level", left / F.sum("_weight").over(onward))
    target = F.least(F.col("_limit"), F.max("_level").over(everything) * F.col("_weight"))
    return level.select("source", "source_size", target.alias("target"))


def uniform(seed: int, *columns: Column) -> Column:
    """A number in [0, 1) that depends only on ``seed`` and the given values."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0**-53)


def assign_copies(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    growth: float = 1.5,
    max_rate: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``_mix``: size, source_size, target and copies of each document.

    ``docs`` has doc_id, text and source, and no ``_mix``; its other columns stay.

    A source's repetition rate is its target over its words. Each document is
    taken floor(rate) times, and once more if a number drawn from a hash of
    its id and text is below the fraction, so a rerun or a repeated task
    decides alike. Rows that repeat a document whole are decided alike too. A
    null or empty text has size 0. The table of sources is stored first, so
    that the planner knows its size when it chooses the join.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("source_size"))
    targets = stored(source_targets(sizes, weights, growth, max_rate), "source-targets").select(
        F.struct("source", "source_size", "target").alias("_mix")
    )
    joined = docs.join(targets, F.col("source").eqNullSafe(F.col("_mix.source")), "left")
    size, target = F.col("_mix.source_size"), F.col("_mix.target")
    rate = F.when(size > 0, target / size).otherwise(F.lit(0.0))
    extra = uniform(seed, F.col("doc_id"), F.col("text")) < rate - F.floor(rate)
    copies = (F.floor(rate) + extra.cast("int")).cast("int")
    mix = F.struct(
        word_count(F.col("text")).alias("size"),
        size.alias("source_size"),
        target.alias("target"),
        copies.alias("copies"),
    )
    return joined.withColumn("_mix", mix)


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`assign_copies` says."""
    taken = assign_copies(docs, **options).where("_mix.copies > 0")
    repeats = F.explode(F.sequence(F.lit(1), F.col("_mix.copies")))
    return taken.withColumn("_mix", repeats).drop("_mix")
