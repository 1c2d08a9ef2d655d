"""Nearest neighbours of a query set by inner product, as a join of vector blocks.

Queries and candidates are packed into blocks of bounded size; every query block
meets every candidate block in one task. A tile first multiplies int8 codes and
bounds the quantisation error of each product. Only candidates whose upper bound
reaches the k-th best lower bound are multiplied again in double precision, so
the result is exact. The k best of each tile meet in one heap per query.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.session import materialize

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16384
STRIPE = 256


def usable(vector: Column) -> Column:
    """A vector takes part if it has components, all finite, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _pack(key: tuple, rows: pa.Table) -> pa.Table:
    """One row per vector length; of rows that repeat a vec_id the smallest vector stays."""
    ids = rows.column("vec_id").to_numpy()
    vectors = rows.column("vector").combine_chunks()
    sizes, flat = vectors.value_lengths().to_numpy(), vectors.flatten().to_numpy()
    ends = np.cumsum(sizes)
    out: dict[str, list] = {"dim": [], "ids": [], "vectors": []}
    taken: set[int] = set()
    for dim in np.unique(sizes).tolist():
        at = np.flatnonzero(sizes == dim)
        block = flat[(ends[at] - dim)[:, None] + np.arange(dim)]
        order = np.lexsort((*block.T[::-1], ids[at]))
        new = np.concatenate(([True], np.diff(ids[at][order]) != 0))
        order = order[new & ~np.isin(ids[at][order], list(taken))]
        taken.update(ids[at][order].tolist())
        out["dim"].append(dim)
        out["ids"].append(ids[at][order].astype(np.int64).tobytes())
        out["vectors"].append(block[order].astype(np.float64).tobytes())
    return pa.table({"tile": pa.array([key[0].as_py()] * len(out["dim"]), pa.int32()), "dim": pa.array(out["dim"], pa.int32()),
                     "ids": pa.array(out["ids"], pa.binary()), "vectors": pa.array(out["vectors"], pa.binary())})


def _codes(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """int8 codes of each row and the step between codes."""
    step = np.abs(x).max(1) / 127
    step[step == 0] = 1
    return np.rint(x / step[:, None]).astype(np.int8), step


def best_of_tile(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, row_ids: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(query_id, vec_id, score) arrays that hold the k best rows of the tile for every query."""
    row_code, row_step = _codes(rows)
    row_sum, row_real = np.abs(rows).sum(1), row_code.astype(np.float32).T
    for a in range(0, len(queries), STRIPE):
        own, own_ids = queries[a : a + STRIPE], query_ids[a : a + STRIPE]
        code, step = _codes(own)
        # Codes are whole numbers, so the float product of a few thousand components is exact enough for the slack.
        near = (code.astype(np.float32) @ row_real) * (step[:, None] * row_step)
        slack = (np.abs(own).sum(1) + own.shape[1] * step)[:, None] * (row_step / 2) + (step / 2)[:, None] * row_sum
        slack = slack * 1.001 + 1e-6 * np.abs(near)
        near[own_ids[:, None] == row_ids] = -np.inf
        low = near - slack
        floor = np.partition(low, -k, axis=1)[:, -k] if len(rows) > k else np.full(len(own), -np.inf)
        q, r = np.nonzero((near + slack >= floor[:, None]) & np.isfinite(near))
        score = np.concatenate([np.zeros(0), *((own[q[i : i + 65536]] * rows[r[i : i + 65536]]).sum(1) for i in range(0, len(q), 65536))])
        order = np.lexsort((row_ids[r], -score, q))
        q, r, score = q[order], r[order], score[order]
        first = np.searchsorted(q, q)
        kept = np.arange(len(q)) - first < k
        yield own_ids[q[kept]], row_ids[r[kept]], score[kept]


def _score(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in range(batch.num_rows):
                row = {name: batch.column(name)[tile].as_py() for name in ("dim", "ids", "vectors", "query_ids", "query_vectors")}
                sides = [(np.frombuffer(row[v]).reshape(-1, row["dim"]), np.frombuffer(row[i], np.int64)) for v, i in (("query_vectors", "query_ids"), ("vectors", "ids"))]
                for found in best_of_tile(*sides[0], *sides[1], k):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    return run


def _merge(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vec, score in zip(*(batch.column(c).to_pylist() for c in ("query_id", "vec_id", "score")), strict=True):
                heap = heaps.setdefault(query, [])
                (heapq.heappush if len(heap) < k else heapq.heappushpop)(heap, (score, -vec))
        rows = [(query, rank, -back, score) for query, heap in heaps.items() for rank, (score, back) in enumerate(sorted(heap, reverse=True), 1)]
        columns = list(zip(*rows, strict=True)) if rows else [[], [], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.float64()), strict=True)], ["query_id", "rank", "vec_id", "score"])

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the ``k`` rows nearest to each query row.

    ``vectors`` has vec_id and embedding (an array of numbers); ``is_query`` says
    which rows are queries. Nearness is the largest inner product, ties go to the
    smaller vec_id, and a query never finds its own vec_id. Vectors that are null,
    empty, all zero or hold a null or non-finite component take no part, nor do
    rows without vec_id. A query meets only vectors of its own length.
    """
    rows = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), is_query.alias("asks"))
    total, asking = (x or 0 for x in rows.agg(F.count("*"), F.sum(F.col("asks").cast("int"))).first())

    def blocks(part: DataFrame, count: int) -> DataFrame:
        tile = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, count))).cast("int")
        return part.select("vec_id", "vector", tile.alias("tile")).groupBy("tile").applyInArrow(_pack, "tile int, dim int, ids binary, vectors binary")

    query_tiles = -(-asking // QUERY_BLOCK)
    queries = materialize(blocks(rows.where("asks"), query_tiles)).select("tile", "dim", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    candidates = blocks(rows, -(-total // CANDIDATE_BLOCK)).drop("tile").withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(max(0, query_tiles - 1)))))
    tiles = candidates.join(queries, ["tile", "dim"]).select("dim", "ids", "vectors", "query_ids", "query_vectors")
    found = tiles.mapInArrow(_score(k), "query_id long, vec_id long, score double")
    return found.repartition("query_id").mapInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
