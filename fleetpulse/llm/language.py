"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDERS = 3  # n-grams of one to so many characters
BUCKETS = 1 << 16
UNDETERMINED = "und"
_CHUNK = 1 << 17
_DOCUMENTS = -1
_SPACE = 32
_SPREAD = np.uint32(0x9E3779B1)
_FINISH = np.uint32(0x85EBCA6B)


def _folded(code: int) -> int:
    char = chr(code)
    return ord(char.lower()[0]) if char.isalpha() else _SPACE if code else 0


#: Lower case of the letters among the first 65,536 code points, a space for all else but 0.
_FOLD = np.fromiter(map(_folded, range(1 << 16)), np.uint32, 1 << 16)


@dataclass
class LanguageModel:
    """Languages in code-point order, log prior each, and log P(bucket | language)."""

    languages: list[str]
    prior: np.ndarray
    matrix: np.ndarray  # a row per language, a column per bucket, and a last column of zeros


def _decoded(value: bytes | None) -> str:
    return "" if value is None else value.decode("utf-8", "replace")


def _chunked(texts: list[str]) -> Iterator[tuple[np.ndarray, list[str]]]:
    """Rows and pieces of text, in lists of about ``_CHUNK`` characters.

    A longer text is cut, which costs the few n-grams that lie across a cut.
    """
    rows, pieces, size = [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), _CHUNK) or (0,):
            rows.append(row)
            pieces.append(text[at : at + _CHUNK])
            size += len(pieces[-1])
            if size >= _CHUNK:
                yield np.array(rows), pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield np.array(rows), pieces


def _ngrams(pieces: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order: buckets of the n-grams of ``pieces``, and where each piece starts.

    Letters count in lower case; what stands between them counts as one space.
    Zeros part the pieces, and n-grams with one are in a bucket of their own,
    ``BUCKETS``.
    """
    gap = "\0" * (ORDERS - 1)
    marked = [f" {piece.replace(chr(0), ' ')} {gap}" for piece in pieces]
    codes = np.frombuffer("".join(marked).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < len(_FOLD), _FOLD[codes & np.uint32(len(_FOLD) - 1)], codes)
    kept = codes != _SPACE
    kept[1:] |= kept[:-1].copy()
    starts = np.r_[0, np.cumsum([len(x) for x in marked])[:-1]]
    starts = np.r_[0, np.cumsum(kept)][starts]
    codes = codes[kept]
    gram, parted = codes, codes == 0
    for order in range(1, ORDERS + 1):
        if order > 1:
            gram = gram[:-1] * _SPREAD + codes[order - 1 :]
            parted = parted[:-1] | (codes[order - 1 :] == 0)
        bucket = ((gram ^ (gram >> np.uint32(15))) * _FINISH >> np.uint32(16)).astype(np.intp)
        bucket[parted] = BUCKETS
        yield bucket, starts


def _slices(rows):
    """Parts of up to 1,000 rows of a batch or a series, so that few texts are held decoded."""
    return (rows[at : at + 1000] for at in range(0, len(rows), 1000))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}

    def flush():
        for lang, found in counts.items():
            at = np.flatnonzero(found)
            yield pa.record_batch(
                {"lang": pa.array([lang] * len(at), pa.string()), "bucket": at - 1, "n": found[at]}
            )
        counts.clear()

    for batch in (part for whole in batches for part in _slices(whole)):
        frame = pd.DataFrame({"lang": batch["lang"].to_pylist(), "text": batch["text"].to_pylist()})
        for lang, texts in frame.groupby("lang", sort=False)["text"]:
            if lang not in counts:
                if len(counts) >= 200:
                    yield from flush()
                counts[lang] = np.zeros(BUCKETS + 1, np.int64)
            counts[lang][0] += len(texts)
            for _, pieces in _chunked([_decoded(x) for x in texts]):
                for bucket, _ in _ngrams(pieces):
                    counts[lang][1:] += np.bincount(bucket, minlength=BUCKETS + 1)[:BUCKETS]
    yield from flush()


def train_language_model(docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from the columns text and lang; rows where either is null are left out.

    Each task counts its n-grams per language and only the counts are
    shuffled, so the model has a fixed size per language. No labelled rows
    give a model without languages, which answers ``und`` to everything.
    """
    labelled = docs.where("lang is not null and text is not null")
    counted = labelled.select("lang", F.col("text").cast("binary").alias("text")).mapInArrow(
        _count, "lang string, bucket long, n long"
    )
    total = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    frame = total.to_pandas()
    languages = sorted(frame["lang"].unique())
    matrix = np.full((len(languages), BUCKETS), smoothing)
    prior = np.zeros(len(languages))
    for at, lang in enumerate(languages):
        own = frame[frame["lang"] == lang]
        seen = own[own["bucket"] != _DOCUMENTS]
        matrix[at, seen["bucket"]] += seen["n"]
        prior[at] = own.loc[own["bucket"] == _DOCUMENTS, "n"].sum()
    if languages:
        matrix = np.log(matrix / matrix.sum(axis=1, keepdims=True))
        prior = np.log(prior / prior.sum())
    return LanguageModel(languages, prior, np.pad(matrix, ((0, 0), (0, 1))))


def predict(model: LanguageModel, texts: list[str]) -> pd.DataFrame:
    """Most likely language of each text and its posterior probability."""
    n = len(model.languages)
    lang, score = [UNDETERMINED] * len(texts), np.zeros(len(texts))
    if n and texts:
        total = np.tile(model.prior, (len(texts), 1))
        for rows, pieces in _chunked(texts):
            for bucket, starts in _ngrams(pieces):
                for at, weights in enumerate(model.matrix):
                    np.add.at(total[:, at], rows, np.add.reduceat(weights[bucket], starts))
        best = total.argmax(axis=1)
        spread = np.exp(total - total.max(axis=1, keepdims=True))
        for row, text in enumerate(texts):
            if any(map(str.isalpha, text)):
                lang[row], score[row] = model.languages[best[row]], 1 / spread[row].sum()
    return pd.DataFrame({"lang": lang, "score": score})


def identify_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A column (lang, score) for the text column ``text`` of ``docs``.

    ``und`` with score 0 stands for a null text and for one without letters.
    The model is broadcast once; its size depends on the number of languages
    only. Equal probabilities go to the first language in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            scored = [predict(shared.value, [_decoded(x) for x in some]) for some in _slices(part)]
            yield pd.concat(scored or [predict(shared.value, [])])

    score.__annotations__ = {"parts": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(score, "lang string, score double")(F.col(text).cast("binary"))
