"""Remove lines that many sites share: menus, notices, licences, syndicated text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored

#: Registers of a sketch as a power of two; its standard error is 1.04 / 64.
SKETCH_BITS = 12
#: Relative distance from the threshold (about six standard errors) within which sites are counted.
NEAR = 0.1


def _spaced(text: Column) -> Column:
    """Tabs and carriage returns as spaces; most texts have none and stay as they are."""
    any_ = F.contains(text, F.lit("\t")) | F.contains(text, F.lit("\r"))
    return F.when(any_, F.translate(text, "\t\r", "  ")).otherwise(text)


def _key(line: Column, long_chars: int) -> Column:
    """Hash of a line; the lowest bits hold its length, up to ``long_chars``."""
    chars = F.least(F.char_length(line), F.lit(long_chars)).cast("long")
    return F.shiftleft(F.xxhash64(line), long_chars.bit_length()).bitwiseOR(chars)


def _keys(text: Column, long_chars: int) -> Column:
    """Keys of the lines without surrounding white space, except empty ones."""
    lines = F.filter(F.transform(F.split(_spaced(text), "\n"), F.trim), lambda line: line != "")
    return F.array_distinct(F.transform(lines, lambda line: _key(line, long_chars)))


def _least_sites(key: Column, min_sites: int, long_chars: int) -> Column:
    """Sites that a line must be on: the shorter it is, the more, as chance repeats short lines."""
    chars = key.bitwiseAND(F.lit((1 << long_chars.bit_length()) - 1))
    return F.lit(min_sites * long_chars) / chars


def shared_lines(docs: DataFrame, min_sites: int = 10, long_chars: int = 24) -> DataFrame:
    """(line, first_id): lines that enough sites share, and the smallest doc_id with each.

    Enough are ``min_sites`` for a line of ``long_chars`` characters or more, twice
    as many for one half as long, and so on.
    ``docs`` has doc_id, text and source, the site; all rows without a source
    are one site. Each task builds a HyperLogLog sketch of the sites of each
    line, and the sketches are merged: what is shuffled for a line does not
    grow with the number of its rows. Lines whose estimate is near the
    threshold are decided by an exact count.
    """
    site = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    keys = _keys(F.col("text"), long_chars)
    lines = docs.select("doc_id", site.alias("site"), F.explode(keys).alias("line"))
    spread = lines.groupBy("line").agg(
        F.count("*").alias("n"),
        F.min("doc_id").alias("first_id"),
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("sites"),
    )
    least, sites = _least_sites(F.col("line"), min_sites, long_chars), F.col("sites")
    likely = spread.where((F.col("n") >= least) & (sites >= least * (1 - NEAR)))
    likely = stored(likely, "shared-lines")
    sure = likely.where(sites > least * (1 + NEAR))
    unsure = likely.where(sites <= least * (1 + NEAR))
    counted = lines.join(unsure.select("line"), "line", "left_semi").groupBy("line", "site").agg(F.lit(1))
    counted = counted.groupBy("line").count().where(F.col("count") >= least)
    exact = unsure.join(counted, "line", "left_semi")
    return stored(sure.union(exact).select("line", "first_id"), "boilerplate")


def remove_shared_lines(docs: DataFrame, min_sites: int = 10, long_chars: int = 24) -> DataFrame:
    """``docs`` with each shared line left in one document only, the first by doc_id.

    Adds ``_lines``: (total, removed), a name that ``docs`` must not have. All other columns and rows stay as they
    are, and so does the text of a document without such lines. A text that
    is removed whole becomes empty; a null text stays null. A line shorter
    than ``long_chars`` must be on more sites, as it may well be part of any text.
    Rows with the same doc_id, or with none, are one document here.
    """
    boilerplate = shared_lines(docs.select("doc_id", "text", "source"), min_sites, long_chars)
    keys = _keys(F.col("text"), long_chars)
    found = docs.select("doc_id", F.explode(keys).alias("line")).join(boilerplate, "line")
    found = found.where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    found = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("line").alias("shared"))
    found = found.select(F.struct("id", "shared").alias("_lines"))
    marked = docs.join(found, F.col("doc_id").eqNullSafe(F.col("_lines.id")), "left")
    lines = F.split("text", "\n")
    kept = F.filter(
        lines,
        lambda line: ~F.array_contains("_lines.shared", _key(F.trim(_spaced(line)), long_chars)),
    )
    changed = F.col("_lines").isNotNull()
    total = F.coalesce(F.size(lines), F.lit(0))
    marked = marked.withColumn("_lines", F.struct(total.alias("total"), F.when(changed, kept).alias("kept")))
    changed, kept = F.col("_lines.kept").isNotNull(), F.col("_lines.kept")
    removed = F.when(changed, F.col("_lines.total") - F.size(kept)).otherwise(0)
    return marked.withColumns(
        {
            "text": F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")),
            "_lines": F.struct("_lines.total", removed.alias("removed")),
        }
    )
