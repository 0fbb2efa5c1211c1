"""Exact search for the vectors with the largest inner products.

Vectors are dealt over shards of a bounded size.  Each shard has a ball tree, and
no vector inside a ball can score higher for a query than the ball's centre does
plus the ball's radius times the query's length.  Balls are opened from the
highest such bound down, and those that can't reach a query's current k-th score
are skipped.  A query first searches the shard it lies in, then takes its k-th
score along to all others, so that they have only better vectors to look for.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendtrail.llm.tables import read_table, stored

SHARD_ROWS = 1 << 14
LEAF_ROWS = 256
BLOCK_QUERIES = 512
NO_ID = np.iinfo(np.int64).max
FOUND = "query_row: bigint, query_id: bigint, score: bigint, vec_id: bigint"


class BallTree:
    """Vectors (``points``) with their ``ids`` and ``rows``, in nested balls of halves."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, rows: np.ndarray):
        order = np.lexsort((rows, ids))
        self.points, self.ids, self.rows = points[order], ids[order], rows[order]
        self.balls: list[tuple] = []  # centre, radius, smallest id, the members of a leaf, numbers of the two halves
        self._add(np.arange(len(order)))

    def _add(self, members: np.ndarray) -> int:
        points, number = self.points[members], len(self.balls)
        centre = points.mean(axis=0)
        away = np.sqrt(((points - centre) ** 2).sum(axis=1))
        self.balls.append(())
        halves = None
        if len(members) > LEAF_ROWS:
            far = points[away.argmax()]
            farthest = points[((points - far) ** 2).sum(axis=1).argmax()]
            along = np.argsort(points @ (farthest - far), kind="stable")  # equal vectors stay in order of their ids
            half = len(members) // 2
            halves = self._add(np.sort(members[along[:half]])), self._add(np.sort(members[along[half:]]))
        self.balls[number] = centre, away.max(), self.ids[members[0]], None if halves else members, halves
        return number

    def _bounds(self, ball: int, queries: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        centre, radius = self.balls[ball][:2]
        bounds = queries @ centre
        return bounds + lengths * (radius + 1e-9 * (radius + np.sqrt(centre @ centre))) if radius else bounds  # a little more for rounding

    def search(self, queries: np.ndarray, own: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Scores and ids of the k best vectors for each query, best first, leaving
        out its ``own`` row and all that don't come before (``score``, ``vec_id``)."""
        lengths = np.sqrt((queries * queries).sum(axis=1))
        scores, ids = np.full((len(queries), k), -np.inf, queries.dtype), np.full((len(queries), k), NO_ID)
        score, vec_id = score.copy(), vec_id.copy()
        waiting = [(0.0, 0, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        while waiting:
            _, _, ball, asking, bounds = heapq.heappop(waiting)
            _, _, least, members, halves = self.balls[ball]
            asking = asking[(bounds > score[asking]) | ((bounds == score[asking]) & (least < vec_id[asking]))]
            if not len(asking):
                continue
            if halves:
                for half in halves:
                    bounds = self._bounds(half, queries[asking], lengths[asking])
                    heapq.heappush(waiting, (-float(bounds.max()), int(self.balls[half][2]), half, asking, bounds))
                continue
            found = queries[asking] @ self.points[members].T
            found[own[asking][:, None] == self.rows[members]] = -np.inf
            lowest = np.partition(found, -k, axis=1)[:, -k] if len(members) > k else np.full(len(asking), -np.inf)
            at, member = np.nonzero((found >= np.maximum(lowest, score[asking])[:, None]) & (found > -np.inf))
            query = np.concatenate([np.repeat(np.arange(len(asking)), k), at])
            both = np.concatenate([scores[asking].ravel(), found[at, member]]), np.concatenate([ids[asking].ravel(), self.ids[members[member]]])
            order = np.lexsort((both[1], -both[0], query))
            first = np.searchsorted(query[order], np.arange(len(asking)))
            best = order[first[:, None] + np.arange(k)]
            scores[asking], ids[asking] = both[0][best], both[1][best]
            last, last_id = scores[asking, -1], ids[asking, -1]
            better = (last > score[asking]) | ((last == score[asking]) & (last_id < vec_id[asking]))
            score[asking[better]], vec_id[asking[better]] = last[better], last_id[better]
        return scores, ids


def _vectors(column: pa.Array) -> np.ndarray:
    """Vectors of one length as a matrix, precise enough for exact sums of products."""
    values = np.asarray(column.flatten()).reshape(len(column), -1) if len(column) and len(column[0]) else np.zeros((len(column), 0))
    exact = np.abs(values).max(initial=0.0) ** 2 * values.shape[1] < 1 << 52
    return values if exact else values.astype(np.longdouble)


def _searched(k: int):
    """Searches shard after shard: rows come ordered by vector length and shard,
    in each shard first its vectors, then the queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, vectors, tree = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in ("size", "shard", "asks")])
            cuts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), batch.num_rows]
            for lo, hi in zip(cuts, cuts[1:]):
                if lo == hi:
                    continue
                *here, asks = keys[:, lo].tolist()
                if here != shard:
                    shard, vectors, tree = here, [], None
                part = batch.slice(lo, hi - lo)
                if not asks:
                    vectors.append(part)
                    continue
                if tree is None:
                    if not vectors:
                        continue
                    table = pa.Table.from_batches(vectors).combine_chunks().to_batches()[0]
                    tree, vectors = BallTree(_vectors(table.column("vector")), table.column("vec_id").to_numpy(), table.column("row").to_numpy()), []
                for start in range(0, part.num_rows, BLOCK_QUERIES):
                    block = part.slice(start, BLOCK_QUERIES)
                    own = block.column("row").to_numpy()
                    scores, ids = tree.search(_vectors(block.column("vector")), own, block.column("score").to_numpy(zero_copy_only=False),
                                              block.column("than").to_numpy(zero_copy_only=False), k)
                    query, place = np.nonzero(scores > -np.inf)
                    whole = np.clip(scores[query, place], -(2.0**63), 2.0**63 - 1024).astype(np.int64)
                    yield pa.RecordBatch.from_pydict({"query_row": pa.array(own[query]), "query_id": pa.array(block.column("vec_id").to_numpy()[query]),
                                                      "score": pa.array(whole), "vec_id": pa.array(ids[query, place])})

    return search


def _search(vectors: DataFrame, queries: DataFrame, shards: int, k: int) -> DataFrame:
    none = vectors.select("*", F.lit(0).alias("asks"), F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("than"))
    asked = queries.select(*vectors.columns, F.lit(1).alias("asks"), "score", "than")
    dealt = none.unionByName(asked).repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", "asks")
    return dealt.mapInArrow(_searched(k), FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")))
    return ranked.where(F.col("rank") <= k)


def top_products(embeddings: DataFrame, asks: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row where ``asks`` is true.

    Components count as whole numbers, ``floor(scale * x)``.  Returns ``query_id``,
    ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller ``vec_id``.
    A query is not compared with its own row, but with all others, also those that
    repeat its id.  Rows whose vector or id is null, or that hold a null or a
    component that is not finite, take no part.  Vectors are compared with those of
    their own length.  With fewer than ``k`` other rows, all are returned.
    """
    sound = F.col("vec_id").isNotNull() & F.coalesce(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    vectors = stored(embeddings.where(sound).select(F.col("vec_id").cast("bigint").alias("vec_id"), F.size("embedding").alias("size"), whole.alias("vector"),
                                                    F.coalesce(asks, F.lit(False)).alias("query"), F.monotonically_increasing_id().alias("row")), "vectors")
    shards = vectors.count() // SHARD_ROWS + 1
    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    queries, plain = dealt.where("query").drop("query"), dealt.drop("query")
    open_end = [F.lit(float("-inf")).alias("score"), F.lit(int(NO_ID)).cast("bigint").alias("than")]
    found = stored(_search(plain, queries.select("*", *open_end), shards, k), "found-at-home")
    if shards > 1:
        reached = _best(found, k).where(F.col("rank") == k).select(F.col("query_row").alias("row"), F.col("score").cast("double").alias("score"), F.col("vec_id").alias("than"))
        others = queries.join(reached, "row", "left").withColumns({"score": F.coalesce("score", open_end[0]), "than": F.coalesce("than", open_end[1])})
        others = others.withColumn("home", F.col("shard")).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
        found = found.unionByName(_search(plain, others, shards, k))
    return _best(found, k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all."""
    return top_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
