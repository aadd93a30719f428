"""Tokenizer alignment against a comparison of all pairs of tokens; all texts are made up for the test."""

import os
import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fleetpulse.llm import alignment


def overlapping(ends_a, ends_b):
    spans = [list(zip([0, *ends[:-1]], ends, strict=True)) for ends in (ends_a, ends_b)]
    return [(i, j) for i, a in enumerate(spans[0]) for j, b in enumerate(spans[1]) if max(a[0], b[0]) < min(a[1], b[1])]


@given(st.integers(1, 60), st.integers(1, 20), st.data())
def test_links_are_all_overlapping_pairs(size, part, data):
    inner = st.sets(st.integers(1, size - 1)) if size > 1 else st.just(set())
    a, b = (sorted({*data.draw(inner), size}) for _ in range(2))
    found = alignment.linked_tokens(np.array(a), np.array(b), part)
    assert list(zip(*[x.tolist() for x in found], strict=True)) == overlapping(a, b)


def test_long_equal_stretches():
    a = np.arange(1, 5001)
    b = np.delete(a, [700, 701, 4000])
    found = alignment.linked_tokens(a, b)
    assert len(found[0]) == 5000
    assert (b[found[1]] >= a[found[0]]).all()


class Plain:
    """Tokens and groups from the libraries' own output."""

    def __init__(self):
        folder = os.environ["TOKENIZER_DIR"]
        self.first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.first.encode_special_tokens = True
        self.second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def size(self, at):
        return 1 if self.second.is_byte(at) else len(self.second.id_to_piece(at).replace("▁", " ").encode())

    def __call__(self, text):
        """Ids of both, groups as text and links as pairs of ids."""
        if not text or "▁" in text:
            return [], [], "", []
        a, b = self.first.encode(f" {text}", add_special_tokens=False), self.second.encode(text)
        ends_a = np.cumsum([len(letters) for letters in a.tokens]).tolist()  # a letter stands for a byte
        ends_b = np.cumsum([self.size(at) for at in b]).tolist()
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a.ids[i:to_a])) + "|" + ",".join(map(str, b[j:to_b])))
            i, j = to_a, to_b
        return a.ids, b, ";".join(groups), [(a.ids[x], b[y]) for x, y in overlapping(ends_a, ends_b)]


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    some = ["the", "Unbelievable", "naïve", "1234", "\n", "  ", "<s>", "<|endoftext|>", "漢字", "🙂", "xqzk", "<0x0A>", "don't"]
    own = [" ".join(pick.choices(some, k=pick.randint(1, 40))) for _ in range(40)]
    return [*own, own[0], None, "", " ", "a ▁ b", "word " * 4000]


def test_statistics_equal_a_plain_count(spark, texts, monkeypatch):
    monkeypatch.setattr(alignment, "_BLOCK", 2000)
    monkeypatch.setattr(alignment, "_TEXTS", 3)
    plain = [Plain()(text) for text in texts]
    counts = Counter(pair for *_, links in plain for pair in set(links))
    highest = defaultdict(int)
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)], "doc_id long, text string, block long, links string")
    rows = {r.doc_id: r for r in alignment.alignment_statistics(docs.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, (a, b, groups, links) in enumerate(plain):
        row = rows[i]
        assert (row.n_a, row.n_b, row.n_links) == (len(a), len(b), len(links))
        assert row.n_groups == (groups.count(";") + 1 if groups else 0)
        assert row.n_best == sum(counts[pair] == highest[pair[0]] for pair in links)
        assert row.count_sum == sum(counts[pair] for pair in links)
        assert row.groups_sha256 == (sha256(groups.encode()).hexdigest() if groups else "")


def test_aligned_tokens_give_the_groups(spark):
    docs = spark.createDataFrame([(1, "An unbelievable text"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in alignment.aligned_tokens(docs).collect()}
    cut = [0, *rows[1].ends_a], [0, *rows[1].ends_b]
    groups = [
        ",".join(map(str, rows[1].a[cut[0][i] : cut[0][i + 1]])) + "|" + ",".join(map(str, rows[1].b[cut[1][i] : cut[1][i + 1]]))
        for i in range(len(cut[0]) - 1)
    ]
    assert ";".join(groups) == Plain()("An unbelievable text")[2]
    assert (rows[2].a, rows[2].ends_b) == ([], [])


def test_no_documents(spark):
    assert alignment.alignment_statistics(spark.createDataFrame([], "doc_id long, text string")).count() == 0
