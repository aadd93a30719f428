"""Merkle trees over a table: one root for all rows, and proofs that a row belongs to it.

Every node is the hex SHA-256 of its children, joined. Of the levels above the
rows only each third is stored. A proof needs the levels between as well; they are
computed again for one aligned subtree at a time, from its lowest stored nodes,
and dropped once the siblings on its paths are known.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored

FANOUT = 8
STEP = 3  # levels from one stored level to the next
BLOCK = FANOUT**STEP
NODE = "tree string, at long, height int, digest string"
SIBLINGS = "array<struct<before: string, after: string>>"


def record_digest(*columns: Column) -> Column:
    """Digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def levels(digests: list[str], height: int) -> list[list[str]]:
    """``digests`` and the ``height`` levels of nodes above them; a last run may be shorter."""
    found = [digests]
    for _ in range(height):
        below = found[-1]
        runs = ("".join(below[at : at + FANOUT]) for at in range(0, len(below), FANOUT))
        found.append([sha256(run.encode()).hexdigest() for run in runs])
    return found


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with ``at``, their place in their tree, and ``height``, the levels above them.

    Rows are sorted in ranges and counted per range, so that a tree may hold any share of them.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "manifest-rows")
    part = F.shiftright("row", 33)
    found = rows.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    through, everything = F.sum("n").over(tree.orderBy("part")), F.sum("n").over(tree)
    digits = F.when(everything > 1, F.length(F.conv(everything - 1, 10, FANOUT))).otherwise(0)
    shift = through - F.col("n") - F.col("first")
    found = stored(found.select("tree", "part", shift.alias("shift"), digits.alias("height")), "manifest-ranges")
    return rows.withColumn("part", part).join(found, ["tree", "part"]).select(
        *leaves.columns, (F.col("row") + F.col("shift")).alias("at"), "height"
    )


def _joined(nodes: pa.Table) -> pa.Table:
    """The root of one aligned subtree."""
    nodes = nodes.sort_by("at")
    first = nodes.slice(0, 1).to_pylist()[0]
    root = levels(nodes["digest"].to_pylist(), min(STEP, first["height"]))[-1][0]
    above = {"at": first["at"] // BLOCK, "height": max(0, first["height"] - STEP), "digest": root}
    return pa.Table.from_pylist([{"tree": first["tree"], **above}], _NODE)


_NODE = pa.schema([("tree", pa.string()), ("at", pa.int64()), ("height", pa.int32()), ("digest", pa.string())])


def _block() -> Column:
    """The aligned subtree that a node is in."""
    return F.expr(f"at div {BLOCK}")


def build_trees(leaves: DataFrame, order: list[str]) -> list[DataFrame]:
    """The stored levels of one tree for each value of ``tree``, from the leaves to the roots.

    ``leaves`` has tree (never null), digest and the columns in ``order``,
    which sort the leaves of a tree; other columns stay with them. A tree of
    one leaf has that leaf as its root. No leaves give no trees.
    """
    tiers = [stored(_placed(leaves, order), "manifest-level")]
    height = tiers[0].agg(F.max("height")).first()[0] or 0
    while height > 0:
        nodes = tiers[-1].select("tree", "at", "height", "digest")
        tiers.append(stored(nodes.groupBy("tree", _block()).applyInArrow(_joined, NODE), "manifest-level"))
        height -= STEP
    return tiers


def _siblings(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """``nodes`` of one aligned subtree with their siblings up to the root of the tree."""
    nodes = nodes.sort_by("at")
    found = levels(nodes["digest"].to_pylist(), min(STEP, nodes["height"][0].as_py()))[:-1]
    rest = above["siblings"][0].as_py()
    before, after = [], []
    for at in range(len(nodes)):
        for level in found:
            run = at - at % FANOUT
            before.append("".join(level[run:at]))
            after.append("".join(level[at + 1 : run + FANOUT]))
            at //= FANOUT
        before += [x["before"] for x in rest]
        after += [x["after"] for x in rest]
    each = len(found) + len(rest)
    pairs = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    ends = pa.array(range(0, each * len(nodes) + 1, each) if each else [0] * (len(nodes) + 1), pa.int32())
    nodes = nodes.append_column("siblings", pa.ListArray.from_arrays(ends, pairs))
    for name in [x for x in above.column_names if x not in ("tree", "at", "siblings")]:
        nodes = nodes.append_column(name, pa.array([above[name][0].as_py()] * len(nodes), pa.string()))
    return nodes


def prove(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves of ``tiers`` with ``siblings``: before and after each node on the way up.

    ``above`` has a row (tree, at, siblings) for each root, at 0, with what
    follows beyond it; its other columns are texts and go to all leaves of the tree.
    """
    carried = [name for name in above.columns if name not in ("tree", "at", "siblings")]
    for nodes in reversed(tiers if len(tiers) == 1 else tiers[:-1]):
        fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema]
        schema = ", ".join([*fields, f"siblings {SIBLINGS}", *[f"{name} string" for name in carried]])
        blocks = nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "at"))
        above = blocks.applyInArrow(_siblings, schema)
        if nodes is not tiers[0]:
            above = above.select("tree", "at", "siblings", *carried)
    return above


def inclusion_proofs(leaves: DataFrame, group: str, order: list[str]) -> DataFrame:
    """``leaves`` with subroot, root and ``siblings``, which lead from a row's digest to the root.

    ``leaves`` has a ``digest``. The rows of each ``group`` (null is one too) form a
    tree, sorted by ``order`` with nulls first, and then by digest; the roots of these trees, by
    group, form the last one. Rows that are equal in all this are interchangeable. Other
    columns stay; tree, row, part, at and height may not be among them.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    trees = build_trees(stored(leaves.withColumn("tree", tree), "manifest-digests"), [*order, "digest"])
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("part_of"), "digest")
    top = build_trees(subroots, ["part_of"])
    none = F.array().cast(SIBLINGS)
    roots = top[-1].select("tree", F.lit(0).cast("long").alias("at"), none.alias("siblings"), F.col("digest").alias("root"))
    parts = prove(top, roots)
    above = parts.select(
        F.col("part_of").alias("tree"), F.lit(0).cast("long").alias("at"), "siblings", F.col("digest").alias("subroot"), "root"
    )
    return prove(trees, stored(above, "manifest-subroots")).drop("tree", "at", "height")


def folded(digest: Column, siblings: Column) -> Column:
    """The root that a row's digest and its siblings give; equal to the true one if the row is unchanged."""
    return F.aggregate(siblings, digest, lambda node, x: F.sha2(F.concat(x["before"], node, x["after"]), 256))


def audited_documents(docs: DataFrame) -> DataFrame:
    """Whether each document, as ``presented``, is the one that the manifest lists.

    ``docs`` has doc_id, source, lang, n_chars, text and ``presented``, the text to be
    checked. Returns doc_id, leaf, subroot, root, proof_sha256 (of all siblings),
    folded_root and ``verified``. Nulls and empty texts count as such; repeated rows are leaves each.
    """
    own = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select(
        "doc_id",
        "lang",
        record_digest(*own, F.col("text")).alias("digest"),
        record_digest(*own, F.col("presented")).alias("presented"),
    )
    proofs = inclusion_proofs(leaves, "lang", ["doc_id"])
    joined = F.array_join(F.transform("siblings", lambda x: F.concat(x["before"], x["after"])), "")
    found = proofs.withColumn("folded_root", folded(F.col("presented"), F.col("siblings")))
    return found.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(joined, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
