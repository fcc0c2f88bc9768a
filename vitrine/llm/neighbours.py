"""Nearest neighbours by inner product, from projections to a few dimensions.

Vectors are first placed so that a larger inner product with a query is a
smaller distance, then projected with normally distributed weights. The square
of a projected distance over that of the true one follows a chi-square
distribution. A kd-tree over the projections hands out candidates, nearest
first, to be checked on the original vectors. A query stops when a vector that
is nearer than what it has would, with the wanted probability, have come up by
now.

Vectors are indexed in blocks, each with its own tree. Queries meet the blocks
in blocks of their own, so a task never holds more than one of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.vectors import dimension, rows, usable

DIMENSIONS = 8  # even, for the closed form of the distribution
_LEAF = 64
_STEP = 8


def _leaves(points: np.ndarray) -> list[np.ndarray]:
    """Cells of a kd-tree: halves along the widest side until few points are left."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        own = open_.pop()
        if len(own) <= _LEAF:
            done.append(own)
            continue
        side = np.ptp(points[own], axis=0).argmax()
        half = len(own) // 2
        order = np.argpartition(points[own, side], half)
        open_ += [own[order[:half]], own[order[half:]]]
    return done


def _chance(ratio: np.ndarray) -> np.ndarray:
    """Distribution function of chi-square with DIMENSIONS degrees of freedom."""
    half = np.maximum(ratio, 0) / 2
    return 1 - np.exp(-half) * sum(half ** j / math.factorial(j) for j in range(DIMENSIONS // 2))


class Block:
    """A kd-tree over the projections of some vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, directions: np.ndarray):
        lift = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
        points = np.column_stack([vectors, lift]) @ directions
        leaves = _leaves(points)
        order = np.concatenate(leaves)
        self.ids, self.vectors, self.longest, self.directions = ids[order], vectors[order], longest, directions
        self.cuts = np.cumsum([0, *map(len, leaves)])
        self.low = np.array([points[x].min(axis=0) for x in leaves])
        self.high = np.array([points[x].max(axis=0) for x in leaves])

    def search(self, own: int, query: np.ndarray, k: int, certainty: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` best found, without the row ``own``."""
        at = query @ self.directions[:-1]
        gaps = (np.maximum(np.maximum(self.low - at, at - self.high), 0) ** 2).sum(axis=1)
        order = np.argsort(gaps)
        found, scores = np.zeros(0, np.int64), np.zeros(0)
        reach = self.longest ** 2 + query @ query
        for first in range(0, len(order), _STEP):
            if len(scores) >= k:
                worst = np.partition(scores, len(scores) - k)[len(scores) - k]
                if _chance(gaps[order[first]] / max(reach - 2 * worst, 1e-12)) >= certainty:
                    break
                keep = scores >= worst - 1e-9  # leaves ties to the exact order below
                found, scores = found[keep], scores[keep]
            new = np.concatenate([np.arange(self.cuts[x], self.cuts[x + 1]) for x in order[first:first + _STEP]])
            new = new[self.ids[new] != own]
            found, scores = np.append(found, new), np.append(scores, self.vectors[new] @ query)
        # Summed in one order for all rows, so equal vectors have equal scores.
        scores = (self.vectors[found] * query).sum(axis=1)
        best = np.lexsort((self.ids[found], -scores))[:k]
        return self.ids[found[best]], scores[best]


def _packed(vectors: DataFrame, key: str, column: str, names: tuple[str, str], size: int) -> DataFrame:
    """Blocks of at most ``size`` vectors as two binary columns."""
    def pack(batches):
        for batch in batches:
            for first in range(0, len(batch), size):
                part = batch.slice(first, size)
                yield pa.record_batch({names[0]: [part.column(0).to_numpy().astype(np.int64).tobytes()],
                                       names[1]: [rows(part.column(1)).tobytes()]})

    return vectors.select(F.col(key).cast("long"), column).mapInArrow(pack, f"{names[0]} binary, {names[1]} binary")


def nearest_neighbours(vectors: DataFrame, queries: Column, k: int = 20, certainty: float = 0.99,
                       key: str = "vec_id", column: str = "embedding", seed: int = 3) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``queries`` holds, the ``k`` other
    rows with the largest inner product that were found, ties to the smaller id.

    ``certainty`` is the chance not to miss a nearer vector at the stop. Vectors
    that are null, zero or hold null or non-finite components take no part, nor
    do rows with a null key; keys must be unique.
    """
    spark = vectors.sparkSession
    good = vectors.where(F.col(key).isNotNull() & usable(column)).select(key, column)
    size = dimension(good, column)
    squares = F.aggregate(column, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    longest = math.sqrt(good.agg(F.max(squares)).first()[0] or 0)
    directions = spark.sparkContext.broadcast(np.random.default_rng(seed).standard_normal((size + 1, DIMENSIONS)))
    asked = good.where(queries)
    parts = max(1, math.ceil(asked.count() / 512))
    asked = _packed(asked.repartition(parts), key, column, ("query_ids", "queries"), 1024)
    blocks = _packed(good, key, column, ("ids", "vectors"), 8192)

    def search(batches):
        for batch in batches:
            for ids, data, query_ids, queries in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                block = Block(ids, np.frombuffer(data).reshape(len(ids), -1), longest, directions.value)
                found = [(own, *block.search(own, query, k, certainty))
                         for own, query in zip(query_ids, np.frombuffer(queries).reshape(len(query_ids), -1), strict=True)]
                yield pa.record_batch({
                    "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64),
                    "vec_id": np.concatenate([f[1] for f in found]), "score": np.concatenate([f[2] for f in found])})

    # Few rows on either side: whole blocks of queries against whole blocks of vectors.
    met = blocks.crossJoin(asked).select("ids", "vectors", "query_ids", "queries")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours_job(spark, root: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector."""
    return nearest_neighbours(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
