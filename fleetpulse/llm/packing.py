"""Pack tokenized documents into training sequences by a histogram of their lengths.

Which lengths go together is decided once for all documents of a length, so the
plan costs the same at any size. Combinations of up to three lengths that
fill a sequence get repeat counts by non-negative least squares; what rounding
leaves over is packed greedily.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.tokens import byte_tokenizer
from fleetpulse.session import stored

SEQUENCE = 1024
END = 0
SLOTS = ["length", "cuts", "first", "count", "size", "sequence_id", "offset"]


def combinations(window: int) -> np.ndarray:
    """All ascending triples of lengths that add up to ``window``; a zero stands for no document."""
    low, middle = np.indices((window // 3 + 1, window // 2 + 1))
    high = window - low - middle
    good = (low <= middle) & (middle <= high)
    return np.stack([low[good], middle[good], high[good]], axis=1)


def _disjoint(rows: np.ndarray, most: int) -> list[int]:
    """Places of the first rows that have no length in common."""
    used, found = set(), []
    for at, row in enumerate(rows.tolist()):
        own = set(row) - {0}
        if not own & used:
            used |= own
            found.append(at)
            if len(found) == most:
                break
    return found


def repeat_counts(combos: np.ndarray, histogram: np.ndarray, least: float = 1e-3) -> np.ndarray:
    """How often to use each combination: least squares against ``histogram``, none negative.

    An active-set method. Each step lets in the combinations with the steepest
    descent, several at once if they share no length, solves for all in use and leaves out
    those that turn negative. If that lowers the squared error by less than the share ``least``, the
    next step lets in fewer. A single one is let in by moving only until a count in use comes to
    zero, which always lowers the error. ``histogram[0]`` is not used.
    """
    goal = histogram.astype(float)
    goal[0] = 0
    scale = goal.max() or 1.0
    goal /= scale
    used, counts = np.empty(0, int), np.empty(0)
    rest, most = goal, len(goal)
    while most:
        steepness = np.where(combos > 0, rest[combos], 0).sum(axis=1)
        steepness[used] = 0
        best = np.argsort(-steepness, kind="stable")[: 4 * len(goal)]
        best = best[steepness[best] > 1e-9]
        if not len(best):
            break
        new = best[_disjoint(combos[best], most)]
        trial, now = np.r_[used, new], np.r_[counts, np.zeros(len(new))]
        while True:
            matrix = np.zeros((len(goal), len(trial)))
            np.add.at(matrix, (combos[trial].T, np.arange(len(trial))), 1)
            matrix[0] = 0
            square = matrix.T @ matrix
            square[np.diag_indices_from(square)] += 1e-9
            found = np.linalg.solve(square, matrix.T @ goal)
            below = found < 0
            if not below.any():
                break
            if most == 1:
                now += (found - now) * (now[below] / (now[below] - found[below])).min()
                below &= now < 1e-12
            trial, now = trial[~below], now[~below]
        left = goal - matrix @ found
        if left @ left < (rest @ rest) * (1 - least):
            used, counts, rest = trial, found, left
        else:
            most = 1 if 1 < most < 4 else most // 4
    result = np.zeros(len(combos))
    result[used] = counts * scale
    return result


class _Pool:
    """Documents still to be packed, as ranges of the numbers that they have among those of their length."""

    def __init__(self, histogram: np.ndarray):
        self.left = histogram.copy()
        self.ranges = defaultdict(list)
        for length in np.flatnonzero(histogram).tolist():
            self.ranges[length].append((length, 0, 0, int(histogram[length])))
        self.slots, self.sequences = [], 0

    def take(self, length: int, count: int, size: int, offset: int) -> None:
        """Put the first ``size`` tokens of ``count`` documents into as many sequences; the rest stays."""
        sequence = self.sequences
        self.left[length] -= count
        while count:
            whole, cuts, first, n = self.ranges[length].pop()
            if n > count:
                self.ranges[length].append((whole, cuts, first + count, n - count))
                n = count
            self.slots.append((whole, cuts, first, n, size, sequence, offset))
            if size < length:
                self.ranges[length - size].append((whole, cuts + 1, first, n))
                self.left[length - size] += n
            sequence, count = sequence + n, count - n

    def pack(self, lengths: list[int], count: int) -> None:
        """``count`` sequences of these ``lengths``, in turn."""
        offset = 0
        for length in lengths:
            self.take(length, count, length, offset)
            offset += length
        self.sequences += count


def plan(histogram: np.ndarray) -> pd.DataFrame:
    """Where the documents of each length go; ``histogram[n]`` counts those of ``n`` tokens.

    A row stands for ``count`` documents of ``length``, numbered from ``first``:
    their next ``size`` tokens after ``cuts`` earlier pieces go to the
    sequences from ``sequence_id`` on, one each, at ``offset``. A document is only cut to
    fill a sequence that no whole one fits into, and only the last sequence may stay short.
    """
    window = len(histogram) - 1
    pool = _Pool(histogram)
    combos = combinations(window)
    counts = np.rint(repeat_counts(combos, histogram)).astype(np.int64)
    for at in np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]:
        lengths = [x for x in combos[at].tolist() if x]
        pool.pack(lengths, min(int(counts[at]), *(int(pool.left[x]) // lengths.count(x) for x in lengths)))
    while pool.left.any():
        lengths, room, left = [], window, pool.left.copy()
        while (fitting := np.flatnonzero(left[: room + 1])).size:
            lengths.append(int(fitting[-1]))
            left[lengths[-1]] -= 1
            room -= lengths[-1]
        cut = [int(left.argmax())] if room and left.any() else []  # of the most frequent length
        used = lengths + cut
        count = min(int(pool.left[x]) // used.count(x) for x in used) if cut or not room else 1
        for length in cut:
            pool.take(length, count, room, window - room)
        pool.pack(lengths, count)
    return pd.DataFrame(pool.slots, columns=SLOTS)


def tokenized(docs: DataFrame, window: int = SEQUENCE, folder: str | None = None) -> DataFrame:
    """The texts of ``docs`` (doc_id, text) as pieces of at most ``window`` tokens.

    Each has doc_id, ``start`` (the document's tokens before it), doc_tokens, length and
    ``ids``, unsigned 32-bit numbers, lowest byte first. A document ends with the
    token ``END``; a null text is an empty one. ``part`` and ``nth`` number the pieces of a length.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        encode, part = byte_tokenizer(folder).encode_to_numpy, TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                text = (text.as_py() or b"").decode("utf-8", "replace")
                ids = np.append(encode(text, allowed_special="all"), END).astype("<u4")
                for start in range(0, len(ids), window):
                    piece = ids[start : start + window]
                    yield doc_id.as_py(), start, len(ids), len(piece), part, seen[len(piece)], piece.tobytes()
                    seen[len(piece)] += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(pieces(batches), 2000):
            yield pa.record_batch([*map(pa.array, zip(*rows, strict=True), _PIECE.types)], schema=_PIECE)

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, start long, doc_tokens long, length int, part int, nth long, ids binary")


_PIECE = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("start", pa.int64()),
        ("doc_tokens", pa.int64()),
        ("length", pa.int32()),
        ("part", pa.int32()),
        ("nth", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def _placed(slots: pd.DataFrame, histogram: np.ndarray):
    """A function from pieces and their numbers to their places in the sequences."""
    base = np.cumsum(histogram) - histogram  # numbers all pieces, in order of length
    by_cuts = []
    for _, own in slots.groupby("cuts"):
        first = base[own["length"]] + own["first"].to_numpy()
        order = np.argsort(first)
        by_cuts.append([first[order], *(own[name].to_numpy()[order] for name in ("size", "sequence_id", "offset"))])

    def place(length: np.ndarray, number: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """For each cut: rows, where their piece starts, and its size, sequence and offset."""
        rows, start = np.arange(len(length)), np.zeros(len(length), np.int64)
        for first, size, sequence, offset in by_cuts:
            at = base[length[rows]] + number[rows]
            slot = np.searchsorted(first, at, "right") - 1
            yield rows, start[rows], size[slot], sequence[slot] + at - first[slot], offset[slot]
            start[rows] += size[slot]
            rows = rows[start[rows] < length[rows]]

    return place


def pack_documents(docs: DataFrame, window: int = SEQUENCE, folder: str | None = None) -> DataFrame:
    """Sequences of at most ``window`` tokens that hold every document of ``docs`` (doc_id, text).

    Returns a row per piece: doc_id, start, length, doc_tokens, ids (see
    :func:`tokenized`), sequence_id and its ``offset`` there. Sequences have no gaps, and all
    but one are full. Documents longer than ``window`` fill sequences of their own; their
    ends and all others are packed by :func:`plan`. Repeated rows are packed each; an empty table gives no rows.
    """
    pieces = stored(tokenized(docs, window, folder), "token-pieces")
    found = stored(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    histogram = np.zeros(window + 1, np.int64)
    for row in found.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most a row per length
        histogram[row.length] = row.n
    slots = docs.sparkSession.sparkContext.broadcast(plan(histogram))  # grows with the window only

    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    numbered = pieces.join(found.select("part", "length", before.alias("before")), ["part", "length"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = _placed(slots.value, histogram)
        for batch in batches:
            length, number = batch["length"].to_numpy(), batch["number"].to_numpy()
            for rows, begin, size, sequence, offset in place(length, number):
                own = batch.take(pa.array(rows))
                cut = zip(own["ids"].to_pylist(), begin.tolist(), size.tolist(), strict=True)
                yield pa.record_batch(
                    {
                        "doc_id": own["doc_id"],
                        "start": own["start"].to_numpy() + begin,
                        "length": size,
                        "doc_tokens": own["doc_tokens"],
                        "sequence_id": sequence,
                        "offset": offset,
                        "ids": pa.array([ids[4 * at : 4 * (at + n)] for ids, at, n in cut], pa.binary()),
                    }
                )

    numbered = numbered.select("doc_id", "start", "doc_tokens", "length", "ids", (F.col("nth") + F.col("before")).alias("number"))
    return numbered.mapInArrow(
        run, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
    )
