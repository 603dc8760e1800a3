"""Nearest neighbours by cosine with an inverted multi-index.

The two halves of every unit vector are quantised separately, and a pair of centroids names a cell. A
query walks the cells in order of their summed distance, taken from a heap, until it has met a set share
of all entries, and ranks the entries of those cells by their exact cosine.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.common import sampled, stored

#: Vectors on which the two codebooks are fitted, at most about so many.
TRAINING_ROWS = 10_000
#: Centroids for each half of the vectors.
CENTROIDS = 16
#: Share of all entries that a query ranks; more gives better recall for more work.
SHARE = 0.75
#: Entries compared at once; a cell with more is dealt out as several blocks.
BLOCK_ROWS = 4096


def unit(vector: list | None) -> np.ndarray | None:
    """The vector in double precision at length one, or nothing if it is null, zero or not finite."""
    if not vector or None in vector:
        return None
    values = np.asarray(vector, np.float64)
    length = math.sqrt(float((values * values).sum()))
    return values / length if 0 < length < math.inf else None


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves and the number of entries in each cell."""

    first: np.ndarray
    second: np.ndarray
    counts: np.ndarray | None = None

    def distances(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return ((self.first - vector[:half]) ** 2).sum(axis=1), ((self.second - vector[half:]) ** 2).sum(axis=1)

    def cell(self, vector: np.ndarray) -> int:
        a, b = self.distances(vector)
        return int(a.argmin()) * len(self.second) + int(b.argmin())

    def nearest_cells(self, vector: np.ndarray, entries: float) -> Iterator[int]:
        """Cells with entries by rising summed distance, until they hold ``entries`` entries."""
        a, b = self.distances(vector)
        by_a, by_b = a.argsort(kind="stable"), b.argsort(kind="stable")
        heap, seen = [(a[by_a[0]] + b[by_b[0]], 0, 0)], {(0, 0)}
        while heap and entries > 0:
            _, i, j = heapq.heappop(heap)
            cell = int(by_a[i]) * len(b) + int(by_b[j])
            if self.counts[cell]:
                entries -= self.counts[cell]
                yield cell
            for i, j in ((i + 1, j), (i, j + 1)):
                if i < len(a) and j < len(b) and (i, j) not in seen:
                    seen.add((i, j))
                    heapq.heappush(heap, (a[by_a[i]] + b[by_b[j]], i, j))


def _codebook(points: np.ndarray, size: int, rounds: int = 15) -> np.ndarray:
    """Centroids by Lloyd's iteration from distinct starting points."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(3).choice(len(distinct), min(size, len(distinct)), replace=False)]
    for _ in range(rounds):
        nearest = ((centroids**2).sum(axis=1) - 2 * points @ centroids.T).argmin(axis=1)
        centroids = np.array([points[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centroids)])
    return centroids


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` largest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]


def _compare(neighbours: int):
    """Rank the entries of a block for the queries sent there; entries arrive before queries."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, ids, vectors, entries = None, [], [], None
        for batch in batches:
            found = []
            for key, is_query, vec_id, vector in zip(*(c.to_pylist() for c in batch.columns)):
                if key != block:
                    block, ids, vectors, entries = key, [], [], None
                if not is_query:
                    ids.append(vec_id)
                    vectors.append(np.frombuffer(vector, np.float64))
                    continue
                if not len(ids):
                    continue
                if entries is None:
                    entries, ids = np.stack(vectors), np.array(ids)
                query = np.frombuffer(vector, np.float64)
                near = entries @ query
                near[ids == vec_id] = -math.inf
                least = np.partition(near, -neighbours)[-neighbours] if len(near) > neighbours else -math.inf
                close = np.flatnonzero((near >= least - 1e-9) & (near > -math.inf))
                exact = (entries[close] * query).sum(axis=1)  # summed in one order for every entry, so that equal vectors tie
                for i in _best(exact, ids[close], neighbours):
                    found.append((vec_id, int(ids[close[i]]), float(exact[i])))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], ["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, neighbours: int = 5, share: float = SHARE, centroids: int = CENTROIDS, training_rows: int = TRAINING_ROWS
) -> DataFrame:
    """The ``neighbours`` nearest entries of every query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are queries, and every
    row but the query's own is an entry. Nearness is the cosine in double precision, ties go to the smaller
    id. Vectors that are null, zero, of another length than the rest or hold null or non-finite values
    take no part, nor do rows without an id. With fewer entries than ``neighbours`` all are returned.
    """
    named = vectors.where("vec_id IS NOT NULL").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.coalesce(is_query, F.lit(False)).alias("is_query"))
    sample = [unit(row.embedding) for row in sampled(named.select("embedding"), training_rows).collect()]
    sample = [v for v in sample if v is not None]
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return vectors.sparkSession.createDataFrame([], schema)
    size = int(np.median([len(v) for v in sample]))
    points = np.stack([v for v in sample if len(v) == size])
    index = MultiIndex(_codebook(points[:, : size // 2], centroids), _codebook(points[:, size // 2 :], centroids))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, embedding, query in zip(*(c.to_pylist() for c in batch.columns)):
                vector = unit(embedding)
                if vector is not None and len(vector) == size:
                    rows.append((vec_id, query, index.cell(vector), vector.tobytes()))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["vec_id", "is_query", "cell", "vector"])

    entries = stored(named.mapInArrow(assign, "vec_id long, is_query boolean, cell long, vector binary"), "cells")
    counts = np.zeros(len(index.first) * len(index.second), np.int64)
    for row in entries.groupBy("cell").count().collect():
        counts[row.cell] = row["count"]
    index = MultiIndex(index.first, index.second, counts)
    wanted = max(share * int(counts.sum()), neighbours + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for vec_id, vector in zip(*(c.to_pylist() for c in batch.columns)):
                cells = list(index.nearest_cells(np.frombuffer(vector, np.float64), wanted))
                cells = [f"{cell}:{part}" for cell in cells for part in range(math.ceil(counts[cell] / BLOCK_ROWS))]
                yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array([vec_id] * len(cells)), pa.array([vector] * len(cells))], ["block", "vec_id", "vector"])

    parts = F.element_at(F.array(*[F.lit(max(1, math.ceil(int(n) / BLOCK_ROWS))) for n in counts]), (F.col("cell") + 1).cast("int"))
    dealt = entries.select(F.concat_ws(":", "cell", F.pmod(F.hash("vec_id"), parts)).alias("block"), F.lit(False).alias("is_query"), "vec_id", "vector")
    asked = entries.where("is_query").select("vec_id", "vector").mapInArrow(visit, "block string, vec_id long, vector binary")
    both = dealt.unionByName(asked.withColumn("is_query", F.lit(True))).repartition("block").sortWithinPartitions("block", "is_query")
    found = both.mapInArrow(_compare(neighbours), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")
