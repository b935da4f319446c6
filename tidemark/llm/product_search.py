"""Exact search for the greatest inner products by aggregating sorted lists without random access.

Vectors meet queries in blocks.  A block has one sorted list per component,
which a query reads from the end that its weight favours.  What was read gives
every vector a lower and an upper bound; reading stops once no vector outside a
query's best can still reach them, and only then are the few that are left
scored in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import read_corpus
from tidemark.llm.vectors import as_matrix, whole_numbers

SCALE = 256
NEIGHBOURS = 5
# Rows of the table with an id divisible by this are the queries of the report.
QUERY_STEP = 50
# Most queries, and most vectors, that one task holds at a time.
MOST_IN_TASK = 65_536
LEAST_IN_TASK = 4096
# Vectors whose lists are read together, and queries that read them together.
LIST_ROWS = 2048
READERS = 512
# Parts of the lists read before the bounds are looked at again.
READ_PARTS = 4
# Pairs scored at once.
SCORED = 1 << 16


class SortedLists:
    """The components of a block of vectors, each as a sorted list read from both ends."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = np.hstack([vectors, vectors]).astype(float)
        order = np.argsort(vectors, axis=0, kind="stable")
        self.lists = np.take_along_axis(vectors, order, axis=0).astype(float)
        self.place = np.empty_like(order)
        np.put_along_axis(self.place, order, np.arange(len(vectors))[:, None], axis=0)

    def frontier(self, depth: int) -> np.ndarray:
        """The last value read from the top of each list, then from the bottom of each."""
        return np.hstack([self.lists[-depth], self.lists[depth - 1]])

    def bounds(self, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Every vector with its unread components at the frontier, and at the far end of their list."""
        read = np.hstack([self.place >= len(self.lists) - depth, self.place < depth])
        farthest = np.hstack([self.lists[0], self.lists[-1]])
        return np.where(read, self.vectors, self.frontier(depth)), np.where(read, self.vectors, farthest)


def _contenders(lists: SortedLists, weights: np.ndarray, own: np.ndarray, reached: np.ndarray, k: int) -> np.ndarray:
    """Which vectors may be among the ``k`` best of each query (a matrix of queries by vectors).

    ``own`` marks the vectors that a query leaves out and ``reached`` is the
    score of its ``k``-th best so far.
    """
    n = len(lists.vectors)
    # Bounds are sums in floating point, which are exact unless the numbers are huge.
    slack = np.abs(weights).sum(axis=1) * np.abs(lists.lists).max(initial=0) * 2.0**-48
    result = np.zeros(own.shape, dtype=bool)
    reading = np.arange(len(weights))
    for part in range(1, READ_PARTS + 1):
        depth = max(1, n * part // READ_PARTS)
        # While a vector seen in no list could still qualify, the query just reads on.
        sure = weights[reading] @ lists.frontier(depth) < reached[reading] - slack[reading]
        looking = reading if part == READ_PARTS else reading[sure]
        if not len(looking):
            continue
        high, low = lists.bounds(depth)
        upper, lower = weights[looking] @ high.T, weights[looking] @ low.T
        lower[own[looking]] = -np.inf
        least = reached[looking]
        if n >= k:
            least = np.maximum(least, np.partition(lower, n - k, axis=1)[:, n - k])
        possible = (upper >= (least - slack[looking])[:, None]) & ~own[looking]
        done = np.full(len(looking), True) if part == READ_PARTS else possible.sum(axis=1) * 16 <= n
        result[looking[done]] = possible[done]
        reading = np.setdiff1d(reading, looking[done], assume_unique=True)
    return result


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query numbers, ids and scores of the ``k`` vectors with the greatest inner product with each query.

    Ties go to the smaller id.  A vector with the query's own id takes no part.
    """
    weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)]).astype(float)
    asked, found, score = (np.zeros(0, dtype=np.int64) for _ in range(3))
    reached = np.full(len(queries), -np.inf)

    for start in range(0, len(vectors), LIST_ROWS):
        lists = SortedLists(vectors[start : start + LIST_ROWS])
        block_ids = ids[start : start + LIST_ROWS]
        for first in range(0, len(queries), READERS):
            readers = slice(first, first + READERS)
            own = query_ids[readers, None] == block_ids
            query, row = np.nonzero(_contenders(lists, weights[readers], own, reached[readers], k))
            for at in range(0, len(query), SCORED):
                q, r = query[at : at + SCORED] + first, row[at : at + SCORED] + start
                asked, found = np.append(asked, q), np.append(found, ids[r])
                score = np.append(score, np.einsum("ij,ij->i", queries[q], vectors[r]))
                order = np.lexsort((found, -score, asked))
                asked, found, score = asked[order], found[order], score[order]
                rank = np.arange(len(asked)) - np.searchsorted(asked, asked)
                last = rank == k - 1
                reached[asked[last]] = score[last]
                asked, found, score = (c[rank < k] for c in (asked, found, score))
    return asked, found, score


def top_products(queries: DataFrame, vectors: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors with the greatest inner product with each query: ``query_id, rank, vec_id, score``.

    Both tables have ``vec_id`` and ``vector``, an array of whole numbers, and a
    query leaves out the vectors with its own id.  Ties go to the smaller id, and
    a query with fewer than ``k`` others gets them all.  Vectors only meet
    queries of their own length.  Of queries with the same id, the one with the
    greatest vector is asked.

    Queries and vectors are dealt to the cells of a grid, whose sides hold at most
    ``MOST_IN_TASK`` rows, so both may be of any number.
    """
    spark = queries.sparkSession
    queries = queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    n_vectors, n_queries = vectors.count(), queries.count()
    columns = -(-n_queries // MOST_IN_TASK) or 1
    rows = -(-n_vectors // min(MOST_IN_TASK, max(LEAST_IN_TASK, n_vectors // tasks))) or 1

    def dealt(table: DataFrame, own: str, own_parts: int, other: str, other_parts: int) -> DataFrame:
        own_part = F.pmod(F.xxhash64("vec_id"), F.lit(own_parts)).cast("int").alias(own)
        return table.select(
            F.size("vector").alias("length"), own_part, F.explode(F.sequence(F.lit(0), F.lit(other_parts - 1))).alias(other), "vec_id", "vector"
        )

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        query_ids, ids = asked["vec_id"].to_numpy(), held["vec_id"].to_numpy()
        if len(query_ids) and len(ids):
            query, found, score = best_products(query_ids, as_matrix(asked["vector"]), ids, as_matrix(held["vector"]), k)
        else:
            query, found, score = (np.zeros(0, dtype=np.int64) for _ in range(3))
        return pa.table({"query_id": query_ids[query].astype(np.int64), "vec_id": found.astype(np.int64), "score": score.astype(np.int64)})

    cell = ["length", "row", "column"]
    asked = dealt(queries, "column", columns, "row", rows).groupBy(*cell)
    held = dealt(vectors, "row", rows, "column", columns).groupBy(*cell)
    found = asked.cogroup(held).applyInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest embeddings of every 50th one, by inner product of their components in steps of 1/256."""
    vectors = whole_numbers(read_corpus(spark, data_dir, "embeddings"), "vec_id", "embedding", SCALE)
    return top_products(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)
