"""Remove passages that an earlier document, or an earlier part of the same one, already has."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.llm.text import doubled, signed, window_hashes, word_hashes


def sliding(values: np.ndarray, width: int, best=np.minimum) -> np.ndarray:
    """Minimum (or maximum) of each run of ``width`` values, in log(width) steps."""
    done = 1
    while done * 2 <= width:
        values = best(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return best(values[:-rest], values[rest:]) if rest else values


def _levels(text: bytes | None, first: int, last: int) -> list[np.ndarray]:
    """For ``first``, twice that ... up to ``last`` words, the hashes of all windows.

    Nothing for a text with fewer words than ``last``.
    """
    words = word_hashes(text)
    if len(words) < last:
        return []
    levels = [window_hashes(words, first)]
    while first < last:
        levels.append(doubled(levels[-1], first))
        first *= 2
    return [signed(level) for level in levels]


def _anchors(level: np.ndarray, windows: int) -> np.ndarray:
    """For each of the first ``windows`` full windows, the least hash of a shorter one inside.

    Equal full windows have equal anchors, so a passage can only repeat where
    its anchor does, and neighbours mostly share one: an eighth to a fifth of
    all windows need to be counted.
    """
    return sliding(level, len(level) - windows + 1)


def _is_in(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Which of ``values`` are in the ascending array ``held``."""
    if not len(held):
        return np.zeros(len(values), bool)
    return held[np.minimum(np.searchsorted(held, values), len(held) - 1)] == values


def _alive(levels: list[np.ndarray], held: list[np.ndarray]) -> np.ndarray:
    """Starts of the full windows whose anchors of all counted levels repeat."""
    windows = len(levels[-1])
    keep = np.ones(windows, bool)
    for level, repeated in zip(levels[:-1], held, strict=False):
        keep &= _is_in(_anchors(level, windows), repeated)
    return np.flatnonzero(keep)


def _hashes_of_level(table: DataFrame, at: int, first: int, last: int) -> DataFrame:
    """(doc_id, hash, n) of what is to be counted at level ``at``; n is 2 if a document repeats it."""
    before = [f"repeated_{i}" for i in range(at)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, hashes, counts = [], [], []
            columns = [batch[name] for name in ("text", *before)]
            for row, (text, *held) in enumerate(zip(*columns, strict=True)):
                if held and not held[-1].is_valid:
                    continue
                levels = _levels(text.as_py(), first, last)
                if not levels:
                    continue
                starts = _alive(levels, [np.asarray(x.values) for x in held])
                windows = len(levels[-1])
                if at == len(levels) - 1:
                    found, n = np.unique(levels[-1][starts], return_counts=True)
                else:
                    level, width = levels[at], len(levels[at]) - windows + 1
                    anchor = np.full(windows + 2 * (width - 1), np.iinfo(np.int64).min)
                    anchor[width - 1 + starts] = _anchors(level, windows)[starts]
                    found, n = np.unique(level[sliding(anchor, width, np.maximum) == level], return_counts=True)
                rows.append(np.full(len(found), row))
                hashes.append(found)
                counts.append(np.minimum(n, 2))
            if rows:
                ids = batch["doc_id"].take(pa.array(np.concatenate(rows)))
                yield pa.record_batch({"doc_id": ids, "hash": np.concatenate(hashes), "n": np.concatenate(counts)})

    return table.mapInArrow(run, "doc_id long, hash long, n long")


def _without(table: DataFrame, levels: int, first: int, last: int) -> DataFrame:
    """Cut from each text what is covered by windows that it does not own."""
    before = [f"repeated_{i}" for i in range(levels)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, texts = [], [], []
            columns = [batch[name] for name in ("text", "owned", *before)]
            for text, owned, *held in zip(*columns, strict=True):
                words = (text.as_py() or b"").split()
                found = _levels(text.as_py(), first, last) if held[-1].is_valid else []
                total.append(len(words))
                if found:
                    starts = _alive(found, [np.asarray(x.values) for x in held])
                    hashes = found[-1][starts]
                    own = np.zeros(len(starts), bool)
                    own[np.unique(hashes, return_index=True)[1]] = True
                    if owned.is_valid:
                        own &= _is_in(hashes, np.asarray(owned.values))
                    else:
                        own[:] = False
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, starts[~own], 1)
                    np.add.at(edge, starts[~own] + last, -1)
                    cover = np.cumsum(edge)
                    words = [word for word, n in zip(words, cover, strict=False) if not n]
                removed.append(total[-1] - len(words))
                texts.append(b" ".join(words))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": pa.array(total, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64()),
                    "text": pa.array(texts, pa.binary()),
                }
            )

    return table.mapInArrow(run, "doc_id long, n_words long, n_removed long, text binary")


def remove_repeated_passages(docs: DataFrame, size: int = 20, first: int = 10) -> DataFrame:
    """Drop each word of a window of ``size`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or in the same one
    further up; windows are those of the texts as given. Works by levels:
    windows of ``first`` words that repeat are extended to twice that length,
    and so on up to ``size`` (``first`` times a power of two), or until none
    is left. Only what repeats at one length is looked at in the next.

    Returns (doc_id, n_words, n_removed, text) for each row of ``docs`` (doc_id,
    text); ``text`` is the kept words joined by single spaces, as bytes. A null
    text has no words. Rows with the same doc_id, and those with none, which
    come after all others, do not take passages from one another.
    """
    if first < 1 or size % first or (size // first).bit_count() != 1:
        raise ValueError("size must be first, or twice that, or four times, and so on")
    table = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    length, level = first, 0
    while length < size:
        hashes = stored(_hashes_of_level(table, level, first, size), "window-hashes")
        repeated = stored(hashes.groupBy("hash").agg(F.sum("n").alias("n")).where("n > 1").select("hash"), "repeated")
        lists = hashes.join(repeated, "hash").groupBy(F.col("doc_id").alias("_id"))
        lists = stored(lists.agg(F.sort_array(F.collect_set("hash")).alias(f"repeated_{level}")), "repeated-by-document")
        table = table.join(lists, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id")
        length, level = 2 * length, level + 1
    windows = _hashes_of_level(table, level, first, size)
    owners = windows.groupBy("hash").agg(F.min("doc_id").alias("_id")).groupBy("_id")
    owned = owners.agg(F.sort_array(F.collect_list("hash")).alias("owned"))
    return _without(table.join(owned, F.col("doc_id").eqNullSafe(F.col("_id")), "left").drop("_id"), level, first, size)
