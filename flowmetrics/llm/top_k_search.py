"""Exact top-k search by inner product, reading sorted lists in order.

Every dimension of a block of vectors is a list sorted by value. For a query the
lists are read from the end that contributes most, all to the same depth, and each
vector has two bounds: what was read of it plus the least, or the most, that its
unread places can still add. Vectors whose upper bound is under the k-th best score
known so far are out. When few are left, their final scores are resolved; until
then reading goes deeper. Lists are never probed for one vector before that.

Vectors are dealt into parts of a few blocks each. Every part is searched by all
queries, which come to it in blocks, and only the best k of each part go on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowmetrics.llm.packing import record
from flowmetrics.llm.store import keep, shuffle_partitions, table

QUERY_BLOCK, VECTOR_BLOCK = 512, 4096
#: Vector blocks that a part holds on average; their lists stay in memory while queries pass.
PART_BLOCKS = 8
#: Share of each list that is read before bounds are compared, and again. With 64 dimensions
#: bounds rule out no vector before a quarter is read, and most of them at half.
DEPTHS = (0.5, 0.7, 0.85, 1.0)
#: Share of a block's vectors that may be left when final scores are resolved.
FEW = 0.25

_BLOCK = "size int, ids binary, vectors binary"


def _blocks(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """Vectors of equal length packed together, at most ``rows`` in a block."""
    waiting: dict[int, list[tuple[int, np.ndarray]]] = {}

    def packed(size: int) -> pa.RecordBatch:
        ids, vectors = zip(*waiting.pop(size))
        return record([(size, np.array(ids, np.int64).tobytes(), np.stack(vectors).astype(np.float64).tobytes())], _BLOCK)

    for batch in batches:
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = vector.values.to_numpy(zero_copy_only=False)
            waiting.setdefault(len(values), []).append((vec_id, values))
            if len(waiting[len(values)]) == rows:
                yield packed(len(values))
    for size in list(waiting):
        yield packed(size)


class SortedLists:
    """One list per dimension of ``vectors``, best value first, and their reading."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.ascontiguousarray(np.argsort(-self.vectors, axis=0, kind="stable").T)
        self.values = np.take_along_axis(np.ascontiguousarray(self.vectors.T), self.order, axis=1)
        self.order_up, self.values_up = self.order[:, ::-1].copy(), self.values[:, ::-1].copy()

    def search(self, query_id: int, query: np.ndarray, k: int, known: float) -> tuple[np.ndarray, np.ndarray]:
        """Best k ids and scores by (score, smaller id), leaving out scores under ``known``."""
        n, others = len(self.ids), self.ids != query_id
        down = query >= 0
        least = np.where(down, self.values[:, -1], self.values[:, 0]) * query
        lower, read, bound = np.full(n, least.sum()), 0, known
        for share in DEPTHS:
            depth = int(np.ceil(share * n))
            places = np.where(down[:, None], self.order[:, :depth], self.order_up[:, :depth])
            added = np.where(down[:, None], self.values[:, :depth], self.values_up[:, :depth]) * query[:, None]
            frontier = added[:, -1:]
            upper = frontier.sum() + np.bincount(places.ravel(), (added - frontier).ravel(), n)
            lower += np.bincount(places[:, read:].ravel(), (added[:, read:] - least[:, None]).ravel(), n)
            read = depth
            if np.count_nonzero(others) >= k:
                bound = max(bound, np.partition(lower[others], -k)[-k])
            left = np.flatnonzero((upper >= bound - 1e-6) & others)
            if len(left) <= max(FEW * n, k):
                break
        return _best(self.ids[left], self.vectors[left] @ query, k)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    top = np.lexsort((ids, -scores))[:k]
    return ids[top], scores[top]


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Best k of each part for each query; a part's vector blocks come before its query blocks."""
    place, lists = None, []
    for batch in batches:
        for part, size, asked, ids, vectors in zip(*batch.columns):
            if (part.as_py(), size.as_py()) != place:
                place, lists = (part.as_py(), size.as_py()), []
            ids, vectors = np.frombuffer(ids.as_py(), np.int64), np.frombuffer(vectors.as_py()).reshape(-1, size.as_py())
            if not asked.as_py():
                lists.append(SortedLists(ids, vectors))
                continue
            found = []
            for query_id, query in zip(ids, vectors):
                own, scores = np.zeros(0, np.int64), np.zeros(0)
                for block in lists:
                    more = block.search(query_id, query, k, scores[-1] if len(scores) == k else -np.inf)
                    own, scores = _best(np.append(own, more[0]), np.append(scores, more[1]), k)
                found.append((np.full(len(own), query_id), own, scores.astype(np.int64)))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*found)], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both have vec_id and vector, an array of whole numbers. A query does not find rows
    of its own vec_id, nor vectors of another length. Equal scores rank by smaller
    vec_id. Returns query_id, rank (from 1), vec_id and score; fewer rows if there are
    fewer candidates. Rows repeated under one vec_id are candidates each; rows without
    a vec_id take no part. Other columns are ignored.
    """

    def packed(rows: DataFrame, size: int) -> DataFrame:
        return rows.filter("vec_id IS NOT NULL").select("vec_id", "vector").mapInArrow(lambda b: _blocks(b, size), _BLOCK)

    held = keep(packed(vectors, VECTOR_BLOCK), "vector-blocks")
    blocks = held.count()
    parts = max(1, min(blocks, shuffle_partitions(vectors.sparkSession)), -(-blocks // PART_BLOCKS))
    columns = ["part", "size", "asked", "ids", "vectors"]
    searched = held.withColumns({"part": F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"), "asked": F.lit(False)}).select(columns)
    asked = packed(queries, QUERY_BLOCK).withColumns({"part": F.explode(F.sequence(F.lit(0), F.lit(parts - 1))), "asked": F.lit(True)})
    dealt = searched.union(asked.select(columns)).repartition(parts, "part").sortWithinPartitions("part", "size", "asked")
    found = dealt.mapInArrow(lambda b: _search(b, k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def whole_numbers(embeddings: DataFrame) -> DataFrame:
    """Vectors of ``embeddings`` (vec_id, embedding) as floor(256 * x); rows with a null or
    non-finite component, or without a vector, are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.filter(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return usable.select("vec_id", F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))).alias("vector"))


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five nearest vectors, among all, of every vector whose vec_id is divisible by 50."""
    vectors = whole_numbers(table(spark, source_dir, "embeddings"))
    return top_k(vectors, vectors.filter("vec_id % 50 = 0"), 5)
