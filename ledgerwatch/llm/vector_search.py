"""Exact top-k inner-product search over an impact-ordered index.

Vectors are rounded to integers and indexed in blocks. A block keeps its
postings (component, row, value) in segments by quantised impact, the number of
bits of the value, highest first. A search adds up one segment after the other
for all queries at once. After each segment it knows how much the rest can
still change a score. Once that proves that few rows can be among a query's
best, it stops and scores exactly those rows. The index drops nothing, so
the result is that of a full comparison.

Queries are packed in blocks too. A task takes one part of the index past a
group of queries, block by block, and keeps only each query's best rows. Their
scores also let later blocks stop sooner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwatch.session import materialize
from ledgerwatch.sources.tables import read_table

SCALE = 256
NEIGHBOURS = 5
QUERY_EVERY = 50
BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 1024
#: Query blocks that one task holds, about.
QUERY_BLOCKS_PER_TASK = 32
#: Parts of the index. Each leaves at most the wanted number of rows for a query.
INDEX_PARTS = 64
#: A search stops once a query has at most this many possible members per neighbour asked for.
POSSIBLE_PER_NEIGHBOUR = 8

BLOCK = "block long, width int, ids binary, values binary"


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``values``, floor(scale * x) of every component; vectors that
    are missing or hold a missing or non-finite component are left out."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vectors.filter(F.col("embedding").isNotNull() & ~F.exists("embedding", bad)).select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("values"))


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack rows into blocks of ``size``, as binary matrices as wide as the block's longest vector."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(start, size) for start in range(0, batch.num_rows, size)):
                lists = part.column("values")
                lengths = np.diff(lists.offsets.to_numpy())
                matrix = np.zeros((len(lengths), max(1, int(lengths.max()))), "<i8")
                matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
                ids = part.column("vec_id").to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([0]), pa.array([matrix.shape[1]], pa.int32()), pa.array([ids.tobytes()]), pa.array([matrix.tobytes()])],
                    ["block", "width", "ids", "values"])

    return rows.mapInArrow(pack, BLOCK).withColumn("block", F.monotonically_increasing_id())


def _matrix(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], "<i8")
    return ids, np.frombuffer(row["values"], "<i8").reshape(len(ids), row["width"])


class ImpactIndex:
    """One block's postings in segments of falling impact."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        self.ids, self.values = ids, values
        size = np.abs(values).astype(np.float64)
        impact = np.frexp(size)[1]  # bits of the value
        #: For each segment the postings as a matrix, and the largest value of each component behind it.
        self.segments = []
        for level in np.unique(impact[impact > 0])[::-1]:
            now = impact == level
            self.segments.append((np.where(now, values, 0).astype(np.float64), np.where(impact < level, size, 0).max(axis=0)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray, count: int, reached: np.ndarray) -> list[tuple[int, int, int]]:
        """(row of ``queries``, vector, score) of each query's ``count`` best rows here, ties to the smaller id.

        Rows that score less than the query's ``reached`` may be left out.
        """
        width = min(queries.shape[1], self.values.shape[1])
        weights = queries[:, :width].astype(np.float64)
        scores = np.zeros((len(queries), len(self.ids)))
        own = query_ids[:, None] == self.ids[None, :]
        possible: dict[int, np.ndarray] = {}
        open_rows = np.arange(len(queries))
        keep = min(count, len(self.ids))
        for k, (postings, behind) in enumerate(self.segments or [(np.zeros_like(self.values, np.float64), np.zeros(self.values.shape[1]))]):
            scores[open_rows] += weights[open_rows] @ postings[:, :width].T
            rest = np.abs(weights[open_rows]) @ behind[:width]
            part = np.where(own[open_rows], -np.inf, scores[open_rows])
            last = np.partition(part, len(self.ids) - keep, axis=1)[:, len(self.ids) - keep]
            # A row stays possible if its highest score reaches the lowest that the best rows so far can end with.
            least = np.maximum(last - rest, reached[open_rows])
            reach = part + rest[:, None] >= (least - 1e-9 * np.abs(np.where(np.isfinite(least), least, 0)))[:, None]
            done = (reach.sum(axis=1) <= POSSIBLE_PER_NEIGHBOUR * count) | (k + 1 >= len(self.segments))
            for at in np.flatnonzero(done & reach.any(axis=1)):
                possible[int(open_rows[at])] = np.flatnonzero(reach[at])
            open_rows = open_rows[~done]
            if not len(open_rows):
                break
        found = []
        for at, rows in possible.items():
            rows = rows[~own[at, rows]]
            exact = self.values[rows, :width] @ queries[at, :width]
            for i in np.lexsort((self.ids[rows], -exact))[:count]:
                found.append((at, int(self.ids[rows[i]]), int(exact[i])))
        return found


class QueryBlock:
    """Queries and the best rows that they met so far."""

    def __init__(self, ids: np.ndarray, values: np.ndarray, count: int):
        self.ids, self.values, self.count = ids, values, count
        self._best: list[list[tuple[int, int]]] = [[] for _ in ids]  # (negative score, vector)
        self._reached = np.full(len(ids), -np.inf)

    def meet(self, index: ImpactIndex) -> None:
        changed = set()
        for at, vector, score in index.search(self.ids, self.values, self.count, self._reached):
            self._best[at].append((-score, vector))
            changed.add(at)
        for at in changed:
            best = self._best[at] = sorted(self._best[at])[:self.count]
            if len(best) == self.count:
                self._reached[at] = -best[-1][0]

    def rows(self) -> pa.RecordBatch:
        found = [(int(q), vector, -score) for q, best in zip(self.ids, self._best) for score, vector in best]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], ["query_id", "vec_id", "score"])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """The ``count`` rows of ``vectors`` with the highest integer inner product for each row of ``queries``.

    Both have ``vec_id`` and ``values`` as ``whole_vectors`` gives them. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``. A row is no
    candidate of a query with its own id. Ties go to the smaller id. A query has
    fewer rows only if there are fewer candidates. Vectors of unequal length are
    compared as if zeros followed the shorter. Scores are exact as 64-bit integers.
    """
    index = materialize(_blocks(vectors, BLOCK_ROWS))
    asked = materialize(_blocks(queries, QUERY_BLOCK_ROWS))
    parts = max(1, min(INDEX_PARTS, index.count()))
    groups = 1 + asked.count() // QUERY_BLOCKS_PER_TASK
    one_of = lambda n: F.pmod(F.xxhash64("block"), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<long>"))
    pairs = asked.withColumn("indexed", F.lit(False)).withColumn("group", one_of(groups)).withColumn("part", every(parts)).unionByName(
        index.withColumn("indexed", F.lit(True)).withColumn("group", every(groups)).withColumn("part", one_of(parts)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each pair of a group and a part come the queries, then the index blocks."""
        pair, waiting = None, []
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                if pair != (row["group"], row["part"]):
                    yield from (block.rows() for block in waiting)
                    pair, waiting = (row["group"], row["part"]), []
                if not row["indexed"]:
                    waiting.append(QueryBlock(*_matrix(row), count))
                elif waiting:
                    block = ImpactIndex(*_matrix(row))
                    for asking in waiting:
                        asking.meet(block)
        yield from (block.rows() for block in waiting)

    found = pairs.repartition(groups * parts, "group", "part").sortWithinPartitions("group", "part", "indexed").mapInArrow(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 nearest rows of the ``embeddings`` table for every fiftieth ``vec_id``."""
    vectors = whole_vectors(read_table(spark, tables_dir, "embeddings"))
    return nearest_vectors(vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0))
