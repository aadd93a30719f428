"""Packing of documents into training sequences; all texts and lengths are made up for the test."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import packing


def used(combos, counts, window):
    """How many documents of each length the combinations take."""
    found = np.bincount(combos.ravel(), weights=np.repeat(counts, 3), minlength=window + 1)
    found[0] = 0
    return found


def test_combinations_are_all_triples_that_fill_a_window():
    plain = {(a, b, 12 - a - b) for a in range(13) for b in range(a, 13) if b <= 12 - a - b}
    assert {tuple(row) for row in packing.combinations(12).tolist()} == plain


@pytest.mark.parametrize("seed", range(5))
def test_repeat_counts_solve_the_least_squares_problem(seed):
    """At the minimum, no combination in use has a slope, and none outside could lower the error."""
    histogram = np.random.default_rng(seed).integers(0, 100, 31)
    histogram[0] = 0
    combos = packing.combinations(30)
    counts = packing.repeat_counts(combos, histogram, least=0)
    slope = np.append(0, (histogram - used(combos, counts, 30))[1:])[combos].sum(axis=1)
    assert (counts >= 0).all()
    assert slope.max() < 1e-4
    assert np.abs(slope[counts > 0]).max() < 1e-4


def test_lengths_that_combine_exactly_are_not_cut():
    combos = packing.combinations(64)
    counts = np.zeros(len(combos), np.int64)
    counts[random.Random(3).sample(range(len(combos)), 20)] = 1000
    slots = packing.plan(used(combos, counts, 64).astype(np.int64))
    assert slots.loc[slots["cuts"] > 0, "count"].sum() < 0.01 * slots["count"].sum()


@pytest.mark.parametrize(
    "histogram",
    [[0] * 33, [0] * 20 + [10**9] + [0] * 12, [0, *range(32)], [0] * 17 + [7] * 16, [0] * 32 + [5], [0, 1] + [0] * 31],
)
def test_a_plan_takes_every_token_once_and_fills_all_but_one_sequence(histogram):
    slots = packing.plan(np.array(histogram))
    tokens = sum(length * count for length, count in enumerate(histogram))
    assert (slots["size"] * slots["count"]).sum() == tokens
    assert (slots["sequence_id"] + slots["count"]).max() == -(-tokens // 32) or not tokens
    for length, own in slots.groupby("length"):
        assert (own["size"] * own["count"]).sum() == length * histogram[length]
        first = own[own["cuts"] == 0].sort_values("first")
        assert (first["first"] == first["count"].cumsum() - first["count"]).all()


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(8)
    own = [" ".join(pick.choices(["the", "Of", "naïve", "42", "\n", "<|endoftext|>", "xqz"], k=pick.randint(1, 90))) for _ in range(80)]
    return [*own, None, "", " ", "same text", "same text", "long " * 3000]


def test_sequences_hold_every_document_whole(spark, texts):
    """Checked against the ids that the tokenizer's own library gives."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame([(i, t, -1, "x") for i, t in enumerate(texts)], "doc_id long, text string, length long, ids string")
    rows = packing.pack_documents(docs.repartition(5), window=64).collect()
    for i, text in enumerate(texts):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert [r.start for r in own] == np.cumsum([0, *[r.length for r in own]])[:-1].tolist()
        assert {r.doc_tokens for r in own} == {len(ids)}
        assert all(len(r.ids) == 4 * r.length for r in own)
    ends = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert sorted(ends) == list(range(len(ends)))
    assert sorted(ends.values())[1:] == [64] * (len(ends) - 1)


def test_no_documents_no_sequences(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
