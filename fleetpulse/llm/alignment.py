"""Align the tokens that two tokenizers make of the same text.

Both are described by where their tokens end in the text, in bytes. Where one
tokenizer's tokens are those of the other, the two lists of ends are equal at a
fixed shift of the index, so such a stretch is jumped over in steps of doubling length. Only
the groups between are gone through token by token. Many places of a text, or of several, advance
together as numpy arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tokens import byte_tokenizer, piece_tokenizer
from fleetpulse.session import stored

_TEXTS = 200  # aligned at once
_BLOCK = 1 << 21  # bytes of text whose links are looked up together


def linked_tokens(ends_a: np.ndarray, ends_b: np.ndarray, part: int = 256) -> tuple[np.ndarray, np.ndarray]:
    """Indices of all pairs of tokens that overlap, in the order of the text.

    ``ends_a`` and ``ends_b`` ascend and end alike. Parts start after each ``part``-th token
    that ends where one of the other tokenizer does; all are gone through at once.
    """
    cut = np.arange(part - 1, len(ends_a) - 1, part)
    other = np.searchsorted(ends_b, ends_a[cut])
    common = ends_b[other] == ends_a[cut]
    i, j = np.r_[0, cut[common] + 1], np.r_[0, other[common] + 1]
    end = np.r_[i[1:], len(ends_a)]
    partner = np.full(len(ends_a) + len(ends_b), -1)  # b by a + b, which grows from link to link
    while len(i):
        same, probing, size = np.zeros(len(i), np.int64), np.arange(len(i)), 8
        while len(probing):
            ahead = same[probing, None] + np.arange(size)
            equal = ends_a.take(i[probing, None] + ahead, mode="clip") == ends_b.take(j[probing, None] + ahead, mode="clip")
            whole = equal.all(axis=1)
            same[probing] += np.where(whole, size, equal.argmin(axis=1))
            probing = probing[whole & (i[probing] + same[probing] < end[probing])]
            size *= 2
        same = np.minimum(same, end - i)
        inside = np.arange(same.sum()) - np.repeat(np.cumsum(same) - same, same)
        partner[np.repeat(i + j, same) + 2 * inside] = np.repeat(j, same) + inside
        i, j = i + same, j + same
        i, j, end = i[i < end], j[i < end], end[i < end]
        group = np.arange(len(i))
        while len(group):  # up to the next common end
            a, b = i[group], j[group]
            partner[a + b] = b
            ahead = ends_a[a] - ends_b[b]
            i[group] += ahead <= 0
            j[group] += ahead >= 0
            group = group[ahead != 0]
        i, j, end = i[i < end], j[i < end], end[i < end]
    both = np.flatnonzero(partner >= 0)
    return both - partner[both], partner[both]


class Alignment(NamedTuple):
    """Token ids of both tokenizers, the links between them, and the last link of each group."""

    a: np.ndarray
    b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    closing: np.ndarray


_NOTHING = Alignment(*[np.empty(0, np.int64)] * 5)


@lru_cache(maxsize=1)
def _token_bytes(folder: str | None) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Bytes a token has in the first tokenizer; the tokens of the second, and their lengths."""
    first, second = byte_tokenizer(folder), piece_tokenizer(folder)
    sizes = [len(first.decode_single_token_bytes(at)) for at in range(first.n_vocab)]
    pieces = [second.id_to_piece(at) for at in range(second.get_piece_size())]
    pieces = [
        bytes([int(piece[1:-1], 16)]) if second.is_byte(at) else piece.replace("▁", " ").encode()
        for at, piece in enumerate(pieces)
    ]
    return np.array(sizes), pieces, np.array([len(piece) for piece in pieces])


def align(texts: list[bytes | None], folder: str | None = None) -> list[Alignment]:
    """Tokens of each text after one space, and how they overlap.

    Nothing for a null or empty text, or if the tokens of either do not spell the text.
    """
    sizes, pieces, piece_sizes = _token_bytes(folder)
    first, second = byte_tokenizer(folder), piece_tokenizer(folder)
    found, tokens = [_NOTHING] * len(texts), {}
    for at, text in enumerate(texts):
        read = (text or b"").decode("utf-8", "replace")
        b = second.encode(read)
        if text and b"".join(map(pieces.__getitem__, b)) == b" " + text:
            # the first tokenizer never loses a byte
            tokens[at] = first.encode_to_numpy(f" {read}", disallowed_special=()).astype(np.int64), np.array(b)
    if not tokens:
        return found
    all_a, all_b = (np.concatenate(x) for x in zip(*tokens.values(), strict=True))
    ends_a, ends_b = np.cumsum(sizes[all_a]), np.cumsum(piece_sizes[all_b])
    link_a, link_b = linked_tokens(ends_a, ends_b)
    closing = ends_a[link_a] == ends_b[link_b]
    from_a = from_b = start = 0
    for at, (a, b) in tokens.items():
        end = int(np.searchsorted(link_a, from_a + len(a)))
        own = slice(start, end)
        found[at] = Alignment(a, b, link_a[own] - from_a, link_b[own] - from_b, np.flatnonzero(closing[own]))
        from_a, from_b, start = from_a + len(a), from_b + len(b), end
    return found


def aligned_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """The groups of tokens between common ends, for each text of ``docs`` (doc_id, text).

    Returns doc_id, the token ids ``a`` and ``b`` of the whole text, and ``ends_a`` and ``ends_b``: how
    many tokens of each there are up to the end of each group. Texts without tokens have empty lists.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole[at : at + 500] for whole in batches for at in range(0, len(whole), _TEXTS)):
            found = align(batch["text"].to_pylist(), folder)
            ends = [(x.link_a[x.closing] + 1, x.link_b[x.closing] + 1) for x in found]
            columns = [[x.a for x in found], [x.b for x in found], [x for x, _ in ends], [x for _, x in ends]]
            lists = [pa.array(column, pa.list_(pa.int64())).cast(pa.list_(pa.int32())) for column in columns]
            yield pa.record_batch([batch["doc_id"], *lists], ["doc_id", "a", "b", "ends_a", "ends_b"])

    ints = ", ".join(f"{name} array<int>" for name in ("a", "b", "ends_a", "ends_b"))
    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, f"doc_id long, {ints}")


@lru_cache(maxsize=1)
def _numbers(size: int) -> np.ndarray:
    """The letters of ``0,`` to ``size - 1,``, then the same with each other mark; zeros fill the rows."""
    numbers = np.array([f"{at}{mark}" for mark in ",|;\n" for at in range(size)], "S")
    return numbers.view(np.uint8).reshape(len(numbers), -1)


def groups_as_text(found: list[Alignment]) -> list[bytes]:
    """``a1,a2|b1;a3|b2`` for each text: the ids of each group, those of the first tokenizer before the bar."""
    found = [x for x in found if len(x.a)]
    if not found:
        return []
    size = 1 << 16
    a, b = (np.concatenate([x[at] for x in found]) for at in (0, 1))
    end_a, end_b = (np.cumsum([len(x[at]) for x in found]) for at in (0, 1))
    last_a = np.concatenate([x.link_a[x.closing] + end - len(x.a) for x, end in zip(found, end_a, strict=True)])
    last_b = np.concatenate([x.link_b[x.closing] + end - len(x.b) for x, end in zip(found, end_b, strict=True)])
    place_a = np.arange(len(a)) + np.repeat(np.r_[0, last_b + 1][:-1], np.diff(last_a, prepend=-1))
    place_b = np.arange(len(b)) + np.repeat(last_a + 1, np.diff(last_b, prepend=-1))
    rows = np.empty(len(a) + len(b), np.int64)
    rows[place_a], rows[place_b] = a, b
    rows[place_a[last_a]] += size
    rows[place_b[last_b]] += 2 * size
    rows[place_b[end_b - 1]] += size
    letters = _numbers(size)[rows].ravel()
    return letters[letters > 0].tobytes().split(b"\n")[:-1]


_LINKS = pa.schema(
    [
        ("block", pa.int64()),
        ("doc_id", pa.int64()),
        *[(name, pa.int64()) for name in ("n_a", "n_b", "n_groups", "n_links")],
        ("groups_sha256", pa.string()),
        ("links", pa.list_(pa.int32())),
        ("pairs", pa.list_(pa.int64())),
        ("held", pa.list_(pa.int64())),
    ]
)
_COLUMNS = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _block_rows(block: int, ids: list, found: list[Alignment]) -> pa.RecordBatch:
    """A row per document and one for the block, with its distinct pairs and how many documents hold each.

    A document's links are the places of its pairs in that list, ascending, each less the one before.
    """
    sizes = np.array([len(x.link_a) for x in found])
    ends = np.r_[0, np.cumsum(sizes)]
    pairs = np.concatenate([(x.a[x.link_a] << 32) | x.b[x.link_b] for x in found])
    pairs, at = np.unique(pairs, return_inverse=True)
    links = np.sort((np.repeat(np.arange(len(found)), sizes) << 32) | at)
    first = np.diff(links, prepend=-1) != 0  # of a pair in a document
    links &= (1 << 32) - 1
    held = np.bincount(links[first], minlength=len(pairs))
    steps = np.diff(links, prepend=0)
    starts = ends[:-1][sizes > 0]
    steps[starts] = links[starts]
    steps = pa.ListArray.from_arrays(ends.astype(np.int32), steps.astype(np.int32))
    texts = iter(groups_as_text(found))
    digests = [sha256(next(texts)).hexdigest() if len(x.a) else "" for x in found]
    counts = [[len(x.a) for x in found], [len(x.b) for x in found], [len(x.closing) for x in found], sizes.tolist()]
    rows = len(found)
    columns = [
        [block] * (rows + 1),
        [*ids, None],
        *[[*count, None] for count in counts],
        [*digests, None],
    ]
    lists = [pa.concat_arrays([steps, pa.nulls(1, steps.type)])]
    lists += [pa.array([*[None] * rows, x], pa.list_(kind)) for x, kind in ((pairs, pa.int64()), (held, pa.int64()))]
    return pa.record_batch([*map(pa.array, columns, _LINKS.types[:-3]), *lists], schema=_LINKS)


def _scored(docs: pa.Table, pairs: pa.Table) -> pa.Table:
    """Documents of one block with the corpus-wide counts of their links."""
    counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), np.int64)
    at = pairs["at"].to_numpy()
    counts[at], best[at] = pairs["n"].to_numpy(), pairs["best"].to_numpy()
    links = [np.cumsum(x.values.to_numpy()) for x in docs["links"]]
    docs = docs.drop_columns(["block", "links"])
    docs = docs.append_column("n_best", pa.array([int(best[x].sum()) for x in links], pa.int64()))
    return docs.append_column("count_sum", pa.array([int(counts[x].sum()) for x in links], pa.int64()))


def alignment_statistics(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How well the tokenizers' vocabularies match in each text of ``docs`` (doc_id, text).

    A pair of ids counts as often as there are documents that link it. Returns doc_id, n_a,
    n_b, n_groups, n_links, groups_sha256 (of :func:`groups_as_text`), ``n_best`` (links to the most
    frequent partner of their first id) and ``count_sum`` (over all links). Texts without tokens have
    zeros and an empty digest; rows with a repeated doc_id are documents each.

    Documents are taken in blocks. Each block asks once for the counts of its distinct
    pairs, so frequent pairs are not sent once for every document that has them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, ids, found = TaskContext.get().partitionId() << 32, 0, [], []
        for batch in (whole[at : at + _TEXTS] for whole in batches for at in range(0, len(whole), _TEXTS)):
            ids += batch["doc_id"].to_pylist()
            found += align(batch["text"].to_pylist(), folder)
            size += batch.nbytes
            if size >= _BLOCK:
                yield _block_rows(block, ids, found)
                block, size, ids, found = block + 1, 0, [], []
        if found:
            yield _block_rows(block, ids, found)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    lists = "links array<int>, pairs array<long>, held array<long>"
    table = stored(texts.mapInArrow(run, f"block long, doc_id long, {_COLUMNS}, {lists}"), "token-links")
    blocks = table.where("pairs is not null")
    held = blocks.select(F.explode(F.arrays_zip("pairs", "held")).alias("x")).select("x.pairs", "x.held")
    counts = held.groupBy(F.col("pairs").alias("pair")).agg(F.sum("held").alias("n"))
    partners = Window.partitionBy(F.shiftright("pair", 32))  # at most a row for each token of the other
    best = (F.col("n") == F.max("n").over(partners)).cast("long")
    counts = stored(counts.withColumn("best", best), "pair-counts")
    asked = blocks.select(F.col("block").alias("asking"), F.posexplode("pairs").alias("at", "pair")).join(counts, "pair").drop("pair")
    rows = table.where("pairs is null").drop("pairs", "held")
    blocks = rows.groupBy("block").cogroup(asked.groupBy("asking"))
    return blocks.applyInArrow(_scored, f"doc_id long, {_COLUMNS}, n_best long, count_sum long")
