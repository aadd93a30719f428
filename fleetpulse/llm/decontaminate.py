"""Find passages of documents that repeat an item of a benchmark, whole or nearly so."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text import mix, signed, window_hashes, word_hashes
from fleetpulse.session import stored

SHINGLE = 5
#: Two sets that are 80 % alike differ in 10 of 64 bits on average, and in more than 19 about
#: three times in ten thousand.
RADIUS = 19
#: 64 bits in five blocks: of two fingerprints within RADIUS, one block differs in at most three.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
NEAR = RADIUS // len(BLOCKS)
#: Items in one index, on average; it is sent to every task (about 8 kB an item).
INDEXED = 5000
_BITS = np.arange(64, dtype=np.uint64)
MATCHED = ("item_id", "start_word", "n_words", "similarity")
MATCH = "array<struct<item_id: long, start_word: int, n_words: int, similarity: double>>"


@dataclass
class ShingleWeights:
    """A shingle weighs more the fewer items of the whole benchmark have it.

    So a phrase that many items open with does not make a match.
    """

    common: np.ndarray  # shingles of several items, ascending
    weights: np.ndarray
    rarest: float

    def __call__(self, shingles: np.ndarray) -> np.ndarray:
        if not len(self.common):
            return np.full(len(shingles), self.rarest)
        at = np.minimum(np.searchsorted(self.common, shingles), len(self.common) - 1)
        return np.where(self.common[at] == shingles, self.weights[at], self.rarest)


@dataclass
class BenchmarkIndex:
    """Items with their word counts, shingles and fingerprints."""

    items: list[int]
    words: np.ndarray
    sets: list[np.ndarray]
    shingles: np.ndarray  # all shingles, ascending
    weight: ShingleWeights
    lengths: list[np.ndarray]  # per shingle: word counts of the items that have it
    prints: np.ndarray
    tables: list[tuple[np.ndarray, np.ndarray]]  # per block: offsets by value, items near it


def _signs(shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A row per shingle: its weight, with the sign of each bit of its hash."""
    bits = (mix(shingles)[:, None] >> _BITS) & np.uint64(1)
    return np.where(bits == 1, weights[:, None], -weights[:, None])


def _fingerprint(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << _BITS).sum(axis=-1, dtype=np.uint64)


def _block(prints: np.ndarray, at: int, width: int) -> np.ndarray:
    return ((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64)


def _text_shingles(text: bytes | None) -> np.ndarray:
    return window_hashes(word_hashes(text and text.lower()), SHINGLE)


def index_benchmark(found: list[tuple[int, np.ndarray]], weight: ShingleWeights) -> BenchmarkIndex:
    """Index items given by item_id and the shingles of their text, of which each has some."""
    sets = [np.unique(shingles) for _, shingles in found]
    words = np.array([len(s) + SHINGLE - 1 for _, s in found])
    every = np.concatenate(sets)
    order = np.argsort(every, kind="stable")
    shingles, begin = np.unique(every[order], return_index=True)
    lengths = np.split(np.repeat(words, [len(x) for x in sets])[order], begin[1:])
    index = BenchmarkIndex(
        items=[item for item, _ in found],
        words=words,
        sets=sets,
        shingles=shingles,
        weight=weight,
        lengths=[np.unique(x) for x in lengths],
        prints=np.empty(0),
        tables=[],
    )
    index.prints = np.array([_fingerprint(_signs(s, index.weight(s)).sum(axis=0)) for _, s in found], np.uint64)
    for at, width in BLOCKS:
        masks = np.flatnonzero(np.bitwise_count(np.arange(1 << width)) <= NEAR)
        near = (_block(index.prints, at, width)[:, None] ^ masks).ravel()
        order = np.argsort(near, kind="stable")
        offsets = np.searchsorted(near[order], np.arange((1 << width) + 1))
        index.tables.append((offsets, (order // len(masks)).astype(np.int32)))
    return index


def find_items(index: BenchmarkIndex, shingles: np.ndarray, threshold: float) -> list[tuple]:
    """(item_id, start_word, n_words, similarity) of the best window of each item found."""
    at = np.minimum(np.searchsorted(index.shingles, shingles), len(index.shingles) - 1)
    hits = np.flatnonzero(index.shingles[at] == shingles)
    best: dict[int, tuple] = {}
    if not len(hits):
        return []
    # Windows that share nothing with the benchmark are nothing like it: only those around hits
    # get a fingerprint. Rows of ``total`` add up the signs of all shingles so far.
    lengths = [index.lengths[i] for i in at[hits]]
    of_hit, lengths = np.repeat(hits, [len(x) for x in lengths]), np.concatenate(lengths)
    longest = int(lengths.max())
    near = np.unique(np.clip(hits[:, None] + np.arange(-longest, longest + 1), 0, len(shingles) - 1))
    total = np.vstack([np.zeros(64), np.cumsum(_signs(shingles[near], index.weight(shingles[near])), axis=0)])
    # For items longer than the text, the whole text is the only window.
    whole = len(shingles) + SHINGLE - 1
    lengths = np.minimum(lengths, whole + 1)
    for words in np.unique(lengths):
        longer = words > whole
        size = min(words - SHINGLE + 1, len(shingles))
        starts = np.unique(of_hit[lengths == words][:, None] - np.arange(size))
        starts = starts[(starts >= 0) & (starts + size <= len(shingles))]
        if not len(starts):
            continue
        row = np.searchsorted(near, starts)
        prints = _fingerprint(total[row + size] - total[row])
        pairs = []
        for (low, width), (offsets, items) in zip(BLOCKS, index.tables, strict=True):
            value = _block(prints, low, width)
            count = offsets[value + 1] - offsets[value]
            window = np.repeat(np.arange(len(starts)), count)
            step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            pairs.append(np.stack([window, items[np.repeat(offsets[value], count) + step]]))
        window, item = np.hstack(pairs)
        fits = index.words[item] > whole if longer else index.words[item] == words
        window, item = np.unique(np.stack([window[fits], item[fits]]), axis=1)
        close = np.bitwise_count(prints[window] ^ index.prints[item]) <= RADIUS
        for start, number in zip(starts[window[close]], item[close], strict=True):
            own = np.unique(shingles[start : start + size])
            shared = np.intersect1d(own, index.sets[number], assume_unique=True)
            common = index.weight(shared).sum()
            # What the item lacks weighs most, whichever other items have it.
            both = index.weight(index.sets[number]).sum() + (len(own) - len(shared)) * index.weight.rarest
            if common >= threshold * both and common / both > best.get(number, (0,) * 4)[3]:
                best[number] = (index.items[number], int(start), int(min(words, whole)), float(common / both))
    return sorted(best.values())


def _shingles(texts: pd.Series) -> pd.Series:
    return pd.Series([signed(_text_shingles(text)) for text in texts], dtype=object)


_shingles.__annotations__ = {"texts": pd.Series, "return": pd.Series}


def _indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """One index after another, each of the items whose hash falls into its part.

    In how many items a shingle occurs is counted over the whole benchmark. An index
    holds the weights of its own items' shingles.
    """
    whole = benchmark.where("item_id is not null and text is not null")
    texts = whole.select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    shingled = F.pandas_udf(_shingles, "array<long>")("text").alias("shingles")
    items = texts.select("item_id", F.xxhash64("item_id", "text").alias("key"), shingled)
    items = stored(items.where(F.size("shingles") > 0), "benchmark-items")
    n = items.count()
    parts = -(-n // INDEXED)
    if not n:
        return
    each = items.select(F.pmod("key", F.lit(parts)).alias("part"), F.explode(F.array_distinct("shingles")).alias("shingle"))
    held = each.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    held = stored(each.distinct().join(held, "shingle"), "benchmark-shingles")
    for part in range(parts):
        rows = items.where(F.pmod("key", F.lit(parts)) == part).toArrow().to_pandas()
        rows = rows.sort_values(["item_id", "key"])
        found = [
            (int(item), np.asarray(shingles, np.int64).view(np.uint64))
            for item, shingles in zip(rows["item_id"], rows["shingles"], strict=True)
        ]
        if found:
            own = held.where(F.col("part") == part).toArrow().to_pandas()
            common = own["shingle"].to_numpy(np.int64).view(np.uint64)
            order = np.argsort(common)
            weights = np.log2(1 + n / own["held"].to_numpy()[order])
            yield index_benchmark(found, ShingleWeights(common[order], weights, float(np.log2(1 + n))))


def _matches(index: Broadcast, threshold: float) -> Column:
    """A column with the items of an index that ``text`` repeats."""

    def match(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            hits = [find_items(index.value, _text_shingles(text), threshold) for text in part]
            yield pd.Series([[dict(zip(MATCHED, hit, strict=True)) for hit in own] for own in hits], dtype=object)

    match.__annotations__ = {"texts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(match, MATCH)(F.col("text").cast("binary"))


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """A row for each item of ``benchmark`` (item_id, text) that a text of ``docs`` repeats.

    It has the columns of ``docs`` except text and those called as ``MATCHED``: item_id, start_word,
    n_words and similarity of the first of the most alike windows of the item's own
    number of words, or of the whole text if it is shorter. Shingles are of five
    words, A-Z read as a-z. Windows are fingerprinted, an index finds every item
    within ``RADIUS`` bits, and the weighted similarity of the full shingle sets
    decides. Items that are null, have no id or fewer than five words are not
    looked for; a null text or one of fewer words has no matches. The texts are
    read once for each ``INDEXED`` items, so that driver and tasks hold one index
    at a time.
    """
    others = [column for column in docs.columns if column not in ("text", *MATCHED)]
    found = []
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        found.append(stored(docs.select(*others, F.inline(_matches(shared, threshold))), "benchmark-matches"))
        shared.destroy()
    if not found:
        return docs.select(*others, F.inline(F.lit(None).cast(MATCH)))
    return reduce(DataFrame.union, found)
