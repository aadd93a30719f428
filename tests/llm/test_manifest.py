"""Merkle manifest against a tree built plainly in one process; all rows are made up for the test."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from fleetpulse.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, presented string, tree string, at long"


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = [*row[:4], text]
    return joined(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """Root, and for each leaf the (before, after) of its way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 8 * 8
            paths[i].append((nodes[run:place], nodes[place + 1 : run + 8]))
            at[i] = place // 8
        nodes = [joined(*nodes[run : run + 8]) for run in range(0, len(nodes), 8)]
    return nodes[0] if nodes else None, paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4]))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: tree([leaf(row, row[4]) for row in groups[lang]]) for lang in langs}
    root, above = tree([trees[lang][0] for lang in langs])
    found = []
    for lang, beyond in zip(langs, above, strict=True):
        for row, path in zip(groups[lang], trees[lang][1], strict=True):
            node, path = leaf(row, row[5]), path + beyond
            for before, after in path:
                node = joined(*before, node, *after)
            proof = joined(*[x for before, after in path for x in before + after])
            found.append((row[0], leaf(row, row[4]), trees[lang][0], root, proof, node, node == root))
    return found


def audited(spark, rows):
    docs = spark.createDataFrame([(*row, "mine", 1) for row in rows], SCHEMA)
    return [tuple(row) for row in manifest.audited_documents(docs).collect()]


def key(row):
    return [str(value) for value in row]


@pytest.fixture(scope="module")
def rows():
    """Trees of 1 to 600 leaves, an empty and a null group, nulls, repeated rows, and changed texts."""
    sizes = {None: 9, "": 8, "a": 1, "b": 600, "é": 65, "z": 64, **{f"l{i}": 1 for i in range(5)}}
    found = []
    for lang, size in sizes.items():
        for i in range(size):
            text = None if i % 7 == 3 else f"Text {i} ü" * (i % 4)
            changed = text if i % 3 else (text or "changed").lower()
            found.append((len(found) * 3 % 1009, f"s{i % 2}" if i % 5 else None, lang, i or None, text, changed))
    repeated = (5000, "s", "b", 1, "twice", "twice")
    return [*found, repeated, repeated, (None, None, None, None, None, None), (None, "s", "b", 2, "x" * 200_000, "x")]


def test_proofs_equal_those_of_a_plain_tree(spark, rows):
    assert sorted(audited(spark, rows), key=key) == sorted(expected(rows), key=key)


@pytest.mark.parametrize("size", [0, 1, 8])
def test_small_tables(spark, size):
    rows = [(i, "s", "a", 1, "T", "T" if i else "t") for i in range(size)]
    found = sorted(audited(spark, rows), key=key)
    assert found == sorted(expected(rows), key=key)
    assert [row[-1] for row in found] == [i > 0 for i in range(size)]


def test_a_lone_row_is_its_own_root(spark):
    (row,) = audited(spark, [(1, "s", None, 1, "T", "T")])
    assert row[1] == row[2] == row[3]


def test_only_each_third_level_is_stored(spark):
    leaves = spark.range(1000).select(F.lit("").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("digest"))
    tiers = manifest.build_trees(leaves, ["id"])
    assert [tier.count() for tier in tiers] == [1000, 2, 1]
    assert tiers[-1].first().digest == tree([joined(str(i)) for i in range(1000)])[0]
