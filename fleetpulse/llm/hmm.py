"""Score texts with a hidden Markov language model trained by Baum-Welch.

The model runs over symbols: each of the ``OWN_SYMBOLS`` most frequent words,
``CLASSES`` classes of the other words by their last letters, and the end of a
text. A word of a class then has its share of the class, by its count. Every
word, seen or not, so has a probability, and they add up to one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import stored
from fleetpulse.llm.text import signed, word_bounds, word_hashes

#: For rarer words than these, a class tells the states more than the few places of the word itself.
OWN_SYMBOLS = 1 << 13
CLASSES = 256
SYMBOLS = OWN_SYMBOLS + CLASSES + 1
END = SYMBOLS - 1
#: Counts of at most so many frequent words are sent to every task (4 MB); the others are joined.
FREQUENT = 1 << 18
ADDED = 0.1
SEGMENT = 128
_BATCH_TOKENS = 1 << 18


def token_keys(text: bytes | None) -> np.ndarray:
    """A hash of each word, A-Z read as a-z; its lowest byte is the class, from the last two letters."""
    if not text:
        return np.empty(0, np.int64)
    text = text.lower()
    starts, ends = word_bounds(text)
    letters = np.frombuffer(text, np.uint8).astype(np.int64)
    before = np.where(ends - starts > 1, letters[ends - 2], 0)
    kind = letters[ends - 1] * 37 + before * 101 & 0xFF
    return signed(word_hashes(text)) & ~0xFF | kind


@dataclass
class Vocabulary:
    """Counts of the training tokens, with ``ADDED`` for each and for one unseen word."""

    keys: np.ndarray  # frequent words, ascending
    counts: np.ndarray
    symbols: np.ndarray  # own symbol, or -1
    class_mass: np.ndarray  # tokens of each class and what is added
    tokens: int
    types: int
    ends: int

    @property
    def mass(self) -> float:
        return self.tokens + ADDED * (self.types + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [np.empty(0, np.int64), *(token_keys(x.as_py()) for x in batch["text"])]
        keys, n = np.unique(np.concatenate(found), return_counts=True)
        yield pa.record_batch({"key": keys, "n": n})


def count_vocabulary(docs: DataFrame) -> tuple[DataFrame, Vocabulary]:
    """Counts of all words of ``docs`` (a stored table), and what the tasks need of them."""
    found = docs.select("text").mapInArrow(_count_tokens, "key long, n long")
    counts = stored(found.groupBy("key").agg(F.sum("n").alias("n")), "token-counts")
    # Steps of a twelfth of a power of two: the first that leaves at most FREQUENT words.
    step = F.floor(F.log2("n") * 12)
    steps = sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True)
    over = np.cumsum([row["count"] for row in steps]) > FREQUENT
    least = steps[int(np.argmax(over))]["step"] + 1 if over.any() else 0
    frequent = counts.where(step >= least).toArrow().to_pandas().sort_values(["n", "key"], ascending=[False, True])
    frequent["symbol"] = np.where(np.arange(len(frequent)) < OWN_SYMBOLS, np.arange(len(frequent)), -1)
    own = frequent[frequent["symbol"] >= 0]
    frequent = frequent.sort_values("key")
    mass = np.full(CLASSES, ADDED)
    tokens = types = 0
    by_class = counts.groupBy(F.col("key").bitwiseAND(F.lit(0xFF)).alias("class"))
    for name, n, kinds in by_class.agg(F.sum("n"), F.count("*")).collect():
        mass[name] += n + ADDED * kinds
        tokens, types = tokens + n, types + kinds
    np.subtract.at(mass, own["key"].to_numpy() & 0xFF, own["n"].to_numpy() + ADDED)
    ends = docs.count()
    vocabulary = Vocabulary(
        frequent["key"].to_numpy(), frequent["n"].to_numpy(), frequent["symbol"].to_numpy(),
        mass, tokens + ends, types + (ends > 0), ends,
    )
    return counts, vocabulary


def _encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Symbols of each text, sums over its frequent words, and the keys of its other words."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v = shared.value
        class_log, count_log = np.log10(v.class_mass), np.log10(v.counts + ADDED)
        for batch in batches:
            symbols, known, base, inner, rare = [], [], [], [], []
            for text in batch["text"]:
                keys = token_keys(text.as_py())
                at = np.minimum(np.searchsorted(v.keys, keys), max(0, len(v.keys) - 1))
                found = v.keys[at] == keys if len(v.keys) else np.zeros(len(keys), bool)
                kind = keys & 0xFF
                symbol = OWN_SYMBOLS + kind
                logs = np.zeros(len(keys))
                if found.any():
                    own = v.symbols[at[found]]
                    symbol[found] = np.where(own >= 0, own, symbol[found])
                    logs[found] = count_log[at[found]]
                classed = symbol >= OWN_SYMBOLS
                symbols.append(np.append(symbol, END).astype(np.uint16).tobytes())
                known.append(int(found.sum()) + (v.ends > 0))
                base.append(logs.sum() + np.log10(v.ends + ADDED))
                inner.append(logs[classed].sum() - class_log[kind[classed]].sum())
                rare.append(keys[~found])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "symbols": pa.array(symbols, pa.binary()),
                    "n_known": pa.array(known, pa.int64()),
                    "base": pa.array(base, pa.float64()),
                    "inner": pa.array(inner, pa.float64()),
                    "rare": pa.array(rare, pa.list_(pa.int64())),
                }
            )

    return docs.mapInArrow(
        run,
        "doc_id long, held_out boolean, symbols binary, n_known long, base double, inner double, rare array<long>",
    ).withColumn("row", F.monotonically_increasing_id())


@dataclass
class HiddenMarkovModel:
    """``start`` holds for the first token of a text, ``inner`` for that of a later segment."""

    start: np.ndarray
    inner: np.ndarray
    moves: np.ndarray  # from state, to state
    emits: np.ndarray  # symbol, state

    @classmethod
    def from_counts(cls, start, inner, moves, emits) -> HiddenMarkovModel:
        """Shares of the counts, with a little of everything so that nothing is impossible."""
        symbols = emits.sum(axis=1, keepdims=True) + 1e-2
        emits = emits + 1e-3 * emits.sum(axis=0) * symbols / symbols.sum() + 1e-9
        share = [x + 1e-3 for x in (start, inner, moves)]
        return cls(*[x / x.sum(axis=-1, keepdims=True) for x in share], emits / emits.sum(axis=0))


def _expected(model: HiddenMarkovModel, symbols: np.ndarray, first: np.ndarray):
    """Expected counts of segments (rows of ``symbols``, -1 behind their ends): forward, backward."""
    rows, steps = symbols.shape
    emits = np.vstack([model.emits, np.ones(len(model.start))])  # -1: after the end, all is certain
    seen = [emits[symbols[:, t]] for t in range(steps)]
    alpha, scale = [], []
    state = np.where(first[:, None], model.start, model.inner)
    for t in range(steps):
        state = (state if t == 0 else state @ model.moves) * seen[t]
        scale.append(state.sum(axis=1, keepdims=True))
        state = state / scale[t]
        alpha.append(state)
    beta = np.ones_like(state)
    moves = np.zeros_like(model.moves)
    gamma = np.empty((steps, rows, len(model.start)))
    for t in range(steps - 1, -1, -1):
        gamma[t] = alpha[t] * beta
        if t:
            ahead = seen[t] * beta / scale[t]
            live = symbols[:, t] >= 0
            moves += alpha[t - 1][live].T @ ahead[live]
            beta = ahead @ model.moves.T
    flat = symbols.T.ravel() + 1
    by_state = [np.bincount(flat, g, SYMBOLS + 1)[1:] for g in gamma.reshape(-1, len(model.start)).T]
    return gamma[0][first].sum(axis=0), gamma[0][~first].sum(axis=0), moves * model.moves, np.array(by_state).T


def _segments(texts: Iterator[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts cut into segments of up to ``SEGMENT`` tokens, in batches; whether each is a first one."""
    parts, first = [], []
    for text in texts:
        for at in range(0, len(text), SEGMENT):
            part = text[at : at + SEGMENT]
            parts.append(np.pad(part, (0, SEGMENT - len(part)), constant_values=-1))
            first.append(at == 0)
            if len(parts) * SEGMENT >= _BATCH_TOKENS:
                yield np.array(parts), np.array(first)
                parts, first = [], []
    if parts:
        yield np.array(parts), np.array(first)


def _reestimated(encoded: DataFrame, model: HiddenMarkovModel) -> HiddenMarkovModel:
    """One Baum-Welch step: each task sums its expected counts, Spark adds them up."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)
    names = [f"state_{i}" for i in range(states)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2 + states + SYMBOLS, states))
        texts = (np.frombuffer(x.as_py(), np.uint16).astype(np.int64) for b in batches for x in b["symbols"])
        for symbols, first in _segments(texts):
            total += np.vstack(_expected(shared.value, symbols, first))
        at = np.flatnonzero(total.any(axis=1))
        yield pa.record_batch({"at": at, **{name: total[at, i] for i, name in enumerate(names)}})

    counts = encoded.select("symbols").mapInArrow(run, ", ".join(["at long", *[f"{name} double" for name in names]]))
    found = counts.groupBy("at").agg(*[F.sum(name).alias(name) for name in names]).toArrow().to_pandas()
    if found.empty:
        return model
    total = np.zeros((2 + states + SYMBOLS, states))
    total[found["at"]] = found[names]
    return HiddenMarkovModel.from_counts(total[0], total[1], total[2 : 2 + states], total[2 + states :])


def train_hmm(encoded: DataFrame, states: int = 8, parts: int = 16, rounds: int = 2) -> HiddenMarkovModel:
    """Baum-Welch over encoded texts, from a seeded random start.

    The first ``parts`` steps see one of as many parts of the texts each, so
    that the states take shape early; ``rounds`` steps over all texts follow,
    and the model is made of the counts of the last.
    """
    random = np.random.default_rng(7)
    emits = random.uniform(0.5, 1.5, (SYMBOLS, states))
    moves = np.ones((states, states)) + 20 * np.eye(states)
    model = HiddenMarkovModel.from_counts(np.ones(states), np.ones(states), moves, emits)
    for part in range(parts):
        model = _reestimated(encoded.where(F.pmod(F.xxhash64("row"), F.lit(parts)) == part), model)
    for _ in range(rounds):
        model = _reestimated(encoded, model)
    return model


def log_likelihood(model: HiddenMarkovModel, texts: list[np.ndarray]) -> np.ndarray:
    """Exact log10 probability of each symbol sequence, by the scaled forward recursion."""
    order = np.argsort([-len(x) for x in texts], kind="stable")
    lengths = np.array([len(texts[i]) for i in order])
    out, begin = np.zeros(len(texts)), 0
    while begin < len(order):  # the longest first, in groups of a bounded size
        end = begin + max(1, _BATCH_TOKENS * 4 // max(1, lengths[begin]))
        group, sizes = order[begin:end], lengths[begin:end]
        table = np.zeros((sizes[0], len(group)), np.uint16)
        for column, i in enumerate(group):
            table[: len(texts[i]), column] = texts[i]
        live = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")
        state, total = np.tile(model.start, (len(group), 1)), np.zeros(len(group))
        for t, n in enumerate(live):
            state = (state[:n] if t == 0 else state[:n] @ model.moves) * model.emits[table[t, :n]]
            scale = state.sum(axis=1)
            total[:n] += np.log10(scale)
            state /= scale[:, None]
        out[group] = total
        begin = end
    return out


def score_texts(docs: DataFrame, **options) -> DataFrame:
    """Log10 probabilities of all texts under a model of those not held out.

    ``docs`` has doc_id, text and held_out. Tokens are the words, A-Z read as
    a-z, and one end per text; a null text is empty. Returns, for each row,
    doc_id, held_out, n_tokens, n_known (tokens that training texts have too),
    train_tokens, base_score (each token by its own count alone) and score
    (the hidden Markov model). Without training texts all tokens are unknown
    and scores are those of the untrained model.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"), "held_out")
    counts, vocabulary = count_vocabulary(texts.where("not held_out"))
    encoded = stored(_encode(texts, vocabulary), "encoded-texts")
    model = train_hmm(encoded.where("not held_out"), **options)

    rare = encoded.select("row", F.explode("rare").alias("key")).groupBy("row", "key").agg(F.count("*").alias("times"))
    rare = rare.join(counts, "key", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    sums = rare.groupBy("row").agg(
        F.sum(F.log10(F.col("n") + ADDED) * F.col("times")).alias("rare_log"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
    )
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def forward(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series(log_likelihood(shared.value, [np.frombuffer(x, np.uint16) for x in part]))

    forward.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.Series]}
    scored = encoded.select(
        "row", "doc_id", "held_out", "n_known", "base", "inner",
        (F.octet_length("symbols") / 2).cast("long").alias("n_tokens"),
        F.pandas_udf(forward, "double")("symbols").alias("forward"),
    ).join(sums, "row", "left")
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * float(np.log10(vocabulary.mass))).alias("base_score"),
        (F.col("forward") + F.col("inner") + rare_log).alias("score"),
    )
