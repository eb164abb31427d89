"""Nearest neighbours by a blocked matrix join over int8 vectors with exact results.

Queries and candidates are dealt into blocks that meet in pairs. In a tile, vectors are scaled to
int8 and multiplied as matrices; what scaling lost bounds each product's error, so a pair is dropped
only when it can't be among a query's nearest. The remaining pairs are computed again from the
original vectors in double precision, and small heaps merge the nearest of each query.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_QUERY_BLOCK, _CANDIDATE_BLOCK = 2000, 20_000
_PAIRS = 200_000


def usable(vector: str):
    """Vectors that have a direction: no null or non-finite component and not all zero."""
    v = F.col(vector)
    return (F.coalesce(F.size(v) > 0, F.lit(False)) & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
            & F.exists(v, lambda x: x != 0))


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as whole numbers up to 127, their scales, and the length of what rounding lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    codes = np.rint(unit / scale).astype(np.int8)
    lost = np.linalg.norm(unit - codes * scale, axis=1)
    return codes, scale[:, 0], lost


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``; equal rows give equal results."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def tile_nearest(query_ids, queries, ids, vectors, k: int) -> list[tuple[int, int, float]]:
    """The ``k`` nearest of each query in one tile, as (query, candidate, cosine), the query's own id left out."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    equal = np.append(False, (vectors[order][1:] == vectors[order][:-1]).all(axis=1))
    starts = np.flatnonzero(~equal)
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.append(starts, len(order))))
    # Of equal vectors only those with the k + 1 smallest ids can be among the nearest.
    keep = np.sort(order[rank <= k])
    ids, vectors = ids[keep], vectors[keep]
    codes, scale, lost = _quantised(vectors)
    found, most = [], max(1, 16_000_000 // len(ids))
    for at in range(0, len(query_ids), most):
        own_ids, own = query_ids[at:at + most], queries[at:at + most]
        q_codes, q_scale, q_lost = _quantised(own)
        near = (q_codes.astype(np.float32) @ codes.astype(np.float32).T).astype(np.float64)
        near *= q_scale[:, None] * scale[None, :]
        # |q.v - q'.v'| <= |q - q'||v| + |q'||v - v'|, and |q'| <= 1 + |q - q'|
        error = q_lost[:, None] + (1 + q_lost[:, None]) * lost[None, :] + 1e-6
        near[own_ids[:, None] == ids[None, :]] = -np.inf
        least = near - error
        bar = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(own), -np.inf)
        q_at, v_at = np.nonzero((near + error >= bar[:, None]) & (near > -np.inf))
        heaps: dict[int, list] = {}
        for part in range(0, len(q_at), _PAIRS):
            i, j = q_at[part:part + _PAIRS], v_at[part:part + _PAIRS]
            for query, score, other in zip(i.tolist(), cosines(own[i], vectors[j]).tolist(), ids[j].tolist()):
                heap = heaps.setdefault(query, [])
                if len(heap) < k:
                    heapq.heappush(heap, (score, -other))
                elif (score, -other) > heap[0]:
                    heapq.heapreplace(heap, (score, -other))
        found += [(int(own_ids[q]), -other, score) for q, heap in heaps.items() for score, other in heap]
    return found


def _tile(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        lists = table.column("v").combine_chunks()
        sizes = np.diff(lists.offsets.to_numpy())
        values = lists.flatten().to_numpy().astype(np.float64)
        asks = table.column("asks").to_numpy(zero_copy_only=False)
        found = []
        at = np.cumsum(sizes) - sizes
        for size in np.unique(sizes):  # vectors of another length can't be compared
            rows = np.flatnonzero(sizes == size)
            vectors = values[at[rows][:, None] + np.arange(size)]
            own = asks[rows]
            if own.any() and not own.all():
                found += tile_nearest(ids[rows[own]], vectors[own], ids[rows[~own]], vectors[~own], k)
        columns = list(zip(*found)) if found else [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "vec_id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})
    return run


def _merge(k: int):
    def run(table: pa.Table) -> pa.Table:
        nearest = heapq.nsmallest(k, zip((-s for s in table.column("score").to_pylist()), table.column("vec_id").to_pylist()))
        return pa.table({"query_id": table.column("query_id").slice(0, len(nearest)),
                         "rank": pa.array(range(1, len(nearest) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in nearest], pa.int64()),
                         "score": pa.array([-s for s, _ in nearest], pa.float64())})
    return run


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors of largest cosine for every query, exact and in double precision.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, nearest first and ties to the smaller ``vec_id``; a query
    with fewer candidates gets them all, and one without any has no row.

    Null ids and vectors that are null, empty, zero or hold null or non-finite components take no part.
    A query is never its own candidate, compared by id. Repeated rows of a table count once.

    Blocks have a fixed size, so the work is queries times candidates, dealt over as many tasks as
    there are tiles. Copies of one vector cost a tile no more than ``k`` + 1 candidates.
    """
    def table(df: DataFrame, asks: bool) -> DataFrame:
        rows = df.where(F.col("vec_id").isNotNull() & usable("embedding")).select(
            F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
        return rows.distinct().withColumn("asks", F.lit(asks))

    asking, given = table(queries, True), table(vectors, False)
    q_blocks = -(-asking.count() // _QUERY_BLOCK) or 1
    v_blocks = -(-vectors.count() // _CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))))

    tiles = dealt(asking, "a", q_blocks, "b", v_blocks).unionByName(dealt(given, "b", v_blocks, "a", q_blocks))
    found = tiles.groupBy("a", "b").applyInArrow(_tile(k), "query_id long, vec_id long, score double")
    return found.groupBy("query_id").applyInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")
