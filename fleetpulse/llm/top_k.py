"""Exact top-k search by inner product, skipping blocks of vectors that cannot hold a hit."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.session import stored

BLOCK = 256
#: Queries sent to the tasks at once; more are searched in several passes.
QUERIES = 4096


def _scaled(items: DataFrame, scale: int) -> DataFrame:
    """(vec_id, place, vector): whole numbers as bytes; ``place`` brings like vectors together.

    ``place`` holds the signs of projections on seeded random directions.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        directions = np.empty((0, 24))
        for batch in batches:
            ids, places, vectors = [], [], []
            for vec_id, value in zip(batch["vec_id"], batch["vector"], strict=True):
                vector = np.array(value.values.to_numpy(zero_copy_only=False), np.float64)
                if value.values.null_count or not np.isfinite(vector).all():
                    continue
                if len(vector) != len(directions):
                    directions = np.random.default_rng(5).standard_normal((len(vector), 24))
                ids.append(vec_id.as_py())
                places.append(int((vector @ directions > 0) @ (1 << np.arange(24))))
                vectors.append(np.floor(scale * vector).astype(np.int64).tobytes())
            yield pa.record_batch(
                {
                    "vec_id": pa.array(ids, pa.int64()),
                    "place": pa.array(places, pa.int64()),
                    "vector": pa.array(vectors, pa.binary()),
                }
            )

    whole = items.where("vec_id is not null and vector is not null")
    return whole.mapInArrow(run, "vec_id long, place long, vector binary")


def _matrix(vectors: list[bytes], width: int) -> np.ndarray:
    """Vectors as rows; a shorter one is filled up with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in enumerate(vectors):
        values = np.frombuffer(vector, np.int64)
        out[row, : len(values)] = values
    return out


def _blocks(placed: DataFrame, width: int) -> DataFrame:
    """Blocks of neighbours: the greatest and least value in each dimension, and the vectors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                part = batch.slice(at, BLOCK)
                block = _matrix(part["vector"].to_pylist(), width)
                columns = (block.max(axis=0), block.min(axis=0), np.asarray(part["vec_id"]), block)
                names = ("high", "low", "ids", "vectors")
                yield pa.record_batch(
                    {name: pa.array([x.tobytes()], pa.binary()) for name, x in zip(names, columns, strict=True)}
                )

    return placed.mapInArrow(run, "high binary, low binary, ids binary, vectors binary")


def _search(blocks: DataFrame, query_ids: np.ndarray, queries: np.ndarray, k: int) -> DataFrame:
    """The best ``k`` of each task's blocks for each query."""
    shared = blocks.sparkSession.sparkContext.broadcast((query_ids, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, queries = shared.value
        none = np.iinfo(np.int64).max
        best = np.full((len(own), k), -np.inf)
        best_ids = np.full((len(own), k), none)
        for batch in batches:
            high, low = (
                np.array([np.frombuffer(x.as_py()) for x in batch[name]]).reshape(batch.num_rows, -1)
                for name in ("high", "low")
            )
            bound = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
            order = np.argsort(-bound, axis=1, kind="stable")
            for rank in range(order.shape[1]):
                block = order[:, rank]
                # An equal bound may hide an equal score with a smaller id.
                open_ = np.flatnonzero(bound[np.arange(len(own)), block] >= best[:, -1])
                if not len(open_):
                    break
                for at in np.unique(block[open_]):
                    rows = open_[block[open_] == at]
                    ids = np.frombuffer(batch["ids"][at].as_py(), np.int64)
                    vectors = np.frombuffer(batch["vectors"][at].as_py()).reshape(len(ids), -1)
                    score = queries[rows] @ vectors.T
                    score[own[rows][:, None] == ids] = -np.inf
                    rows, score = rows[keep := (score >= best[rows, -1:]).any(axis=1)], score[keep]
                    score = np.hstack([best[rows], score])
                    named = np.hstack([best_ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))])
                    first = np.lexsort((named, -score), axis=1)[:, :k]
                    best[rows] = np.take_along_axis(score, first, axis=1)
                    best_ids[rows] = np.take_along_axis(named, first, axis=1)
        row, column = np.nonzero(best > -np.inf)
        yield pa.record_batch(
            {
                "query_id": own[row],
                "vec_id": best_ids[row, column],
                "score": best[row, column].astype(np.int64),
            }
        )

    return blocks.mapInArrow(run, "query_id long, vec_id long, score long")


def exact_top_k(items: DataFrame, is_query, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` nearest other items of each query by inner product: query_id, rank, vec_id, score.

    ``items`` has vec_id and vector; ``is_query`` is a condition on vec_id.
    Components become floor(scale * x), so scores are whole numbers (exact
    below 2**53). Equal scores go to the smaller vec_id. Vectors that are null
    or hold a null or a non-finite number, and rows without an id, take no
    part; of rows with one vec_id, the one with the least bytes does. Shorter
    vectors count as filled up with zeros.

    Like vectors are put into one block, of which the extremes per dimension
    bound every score. A task goes through its blocks by falling bound and
    leaves a query alone once the bound is below its k-th best score.
    """
    vectors = _scaled(items.select("vec_id", "vector"), scale)
    vectors = vectors.groupBy("vec_id").agg(F.min(F.struct("vector", "place")).alias("item"))
    vectors = stored(vectors.select("vec_id", "item.place", "item.vector"), "vectors")
    width = (vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    placed = vectors.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    blocks = stored(_blocks(placed, width), "vector-blocks")
    queries = vectors.where(is_query)
    passes = max(1, -(-queries.count() // QUERIES))
    found = None
    for number in range(passes):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(passes)) == number).toArrow()
        hits = _search(blocks, np.asarray(part["vec_id"]), _matrix(part["vector"].to_pylist(), width), k)
        found = hits if found is None else found.union(hits)
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
