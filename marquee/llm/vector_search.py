"""Exact nearest neighbours by integer inner product, pruned block by block.

Vectors are grouped into blocks of similar ones, each with its components' maxima
and minima. For a query these bound every score in a block. The blocks are scored
in the order of their bounds until the next bound is below the query's k-th best
score so far. Vectors stay where they are read; the queries travel, in groups of a
fixed size, and each task returns its best k per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import table
from marquee.session import run_folder

SCALE = 256
BLOCK = 256
#: Queries that travel at a time.
QUERIES = 8192
FOUND = "query_id long, vec_id long, score long"
LOW = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(math.inf)))
    return vector.isNotNull() & ~F.coalesce(bad, F.lit(False))


def matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """Scaled and floored vectors as whole numbers in doubles, padded with zeros to the longest or ``width``."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max(width, int(lengths.max(initial=0)))))
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(SCALE * values)
    return out


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products; one that 64 bits can't hold becomes the nearest they can."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1]
    if most < 2 ** 53:
        return (queries @ vectors.T).astype(np.int64)
    whole = lambda m: np.array([[int(x) for x in row] for row in m], object).reshape(m.shape)
    return np.clip(whole(queries) @ whole(vectors).T, LOW + 1, np.iinfo(np.int64).max).astype(np.int64)


def by_likeness(vectors: np.ndarray) -> np.ndarray:
    """An order of the vectors whose blocks hold similar ones: halved again and again along the widest component."""
    order = np.arange(len(vectors))
    waiting = [(0, len(order))]
    while waiting:
        a, b = waiting.pop()
        if b - a <= BLOCK:
            continue
        part = vectors[order[a:b]]
        middle = -(-(b - a) // (2 * BLOCK)) * BLOCK
        order[a:b] = order[a:b][np.argpartition(part[:, np.argmax(part.std(axis=0))], middle)]
        waiting += [(a, a + middle), (a + middle, b)]
    return order


class Best:
    """The best ``k`` vectors of each query so far."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, k: int):
        self.ids, self.queries, self.k = ids, queries, k
        self.scores = np.full((len(ids), k), LOW)
        self.found = np.full((len(ids), k), np.iinfo(np.int64).max)

    def score(self, who: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score one block for the queries ``who``."""
        scores = products(self.queries[who], vectors)
        scores[self.ids[who, None] == ids] = LOW
        new = (scores >= self.scores[who, -1:]).any(axis=1)
        who, scores = who[new], scores[new]
        scores = np.hstack([self.scores[who], scores])
        found = np.hstack([self.found[who], np.broadcast_to(ids, (len(who), len(ids)))])
        first = np.lexsort((found, -(scores + 1)), axis=1)[:, :self.k]  # + 1: the lowest number has no negative
        self.scores[who] = np.take_along_axis(scores, first, 1)
        self.found[who] = np.take_along_axis(found, first, 1)

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> int:
        """Search more vectors; returns how many pairs of query and block were scored."""
        if not len(ids) or not len(self.ids):
            return 0
        if vectors.shape[1] > self.queries.shape[1]:
            self.queries = np.pad(self.queries, ((0, 0), (0, vectors.shape[1] - self.queries.shape[1])))
        order = by_likeness(vectors)
        ids, vectors = ids[order], vectors[order]
        starts = np.arange(0, len(ids), BLOCK)
        high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
        bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        bounds += np.abs(bounds) * 1e-9  # above all rounding
        order, scored = np.argsort(-bounds, axis=1, kind="stable"), 0
        left = np.arange(len(self.ids))
        for rank in range(len(starts)):
            block = order[left, rank]
            open_ = bounds[left, block] >= self.scores[left, -1]
            left, block = left[open_], block[open_]
            if not len(left):
                break
            for b in np.unique(block):
                at = slice(starts[b], starts[b] + BLOCK)
                self.score(left[block == b], ids[at], vectors[at])
            scored += len(left)
        return scored


def nearest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: each query's best ``k`` other vectors, ties to the smaller id.

    Vectors that are null or hold a null or a number that isn't finite take no part,
    nor do rows without an id. A query's own id is no candidate, repeated rows of
    other ids are one each. Missing components of shorter vectors count as zero.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "vector-search")
    good = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select("vec_id", "embedding")
    good.where(is_query).dropDuplicates(["vec_id"]).write.parquet(f"{folder}/queries")
    queries = spark.read.parquet(f"{folder}/queries")
    groups = max(1, math.ceil(queries.count() / QUERIES))
    for g in range(groups):
        part = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == g).toArrow().combine_chunks()
        ids = part.column("vec_id").to_numpy()
        sent = spark.sparkContext.broadcast((ids, matrix(pa.concat_arrays(part.column("embedding").chunks))
                                             if len(part) else np.zeros((0, 0))))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best = Best(*sent.value, k)
            for batch in batches:
                best.search(batch.column(0).to_numpy(), matrix(batch.column(1), best.queries.shape[1]))
            who, at = np.nonzero(best.scores > LOW)
            yield table(FOUND, best.ids[who], best.found[who, at], best.scores[who, at])

        good.mapInArrow(run, FOUND).write.parquet(f"{folder}/found/part={g}")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (spark.read.schema(FOUND).parquet(f"{folder}/found").withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
