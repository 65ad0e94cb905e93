"""Exact top-k search by inner product, in one pass over all pairs.

Queries and candidates are packed in cells, and every pair of cells is scored
whole. A task goes through many cells of candidates with one cell of queries and
keeps the k best of each query so far: what doesn't beat the last of them is
dropped at once. The tasks' best are then ranked together. Neither table is ever
held whole in one place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.shared import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY_CELL, CANDIDATE_CELL = 1024, 8192
#: Cells of candidates that one task goes through, and queries it scores at a time.
TASK_CELLS, BLOCK = 32, 256


def whole_vectors(rows: DataFrame, key: str, vector: str, scale: int = 64) -> DataFrame:
    """``id, vector`` with components ``floor(scale * x)`` as longs. Rows with a
    null id or vector, or a null, infinite or NaN component, are left out."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & fine).select(
        F.col(key).alias("id"), F.transform(vector, lambda x: F.floor(scale * x.cast("double"))).alias("vector")
    )


def _cells(vectors: DataFrame, size: int, name: str, together: int) -> DataFrame:
    """``vectors`` packed as ``<name>, <name>_ids, <name>_rows, <name>_kind``, about
    ``together`` cells in a partition."""
    n = max(1, -(-vectors.count() // size))

    def pack(cell: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        # Shorter vectors count as having zeros at the end.
        table = np.zeros((len(rows), max(map(len, rows.vector), default=0)), np.int64)
        for i, v in enumerate(rows.vector):
            table[i, : len(v)] = v
        kind = np.result_type(*(np.min_scalar_type(-abs(int(x)) - 1) for x in (table.min(initial=0), table.max(initial=0))))
        return pd.DataFrame({name: [cell[0]], f"{name}_ids": [rows.id.to_numpy(np.int64).tobytes()], f"{name}_rows": [table.astype(kind).tobytes()], f"{name}_kind": [kind.str]})

    dealt = vectors.withColumn(name, F.pmod(F.monotonically_increasing_id(), F.lit(n)).cast("int"))
    packed = dealt.groupBy(name).applyInPandas(pack, f"{name} int, {name}_ids binary, {name}_rows binary, {name}_kind string")
    return written(packed, f"{name}-cells").repartition(-(-n // together))


def _side(row: dict, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a cell."""
    ids = np.frombuffer(row[f"{name}_ids"], np.int64)
    return ids, np.frombuffer(row[f"{name}_rows"], row[f"{name}_kind"]).reshape(len(ids), -1)


class _Best:
    """The ``k`` best candidates so far of each query of a block."""

    def __init__(self, ids: np.ndarray, k: int):
        self.ids, self.k = ids, k
        self.place, self.score, self.candidate = (np.empty(0, np.int64) for _ in range(3))
        # Score and id of the k-th, once there are k.
        self.full, self.last, self.last_id = np.zeros(len(ids), bool), np.zeros(len(ids), np.int64), np.zeros(len(ids), np.int64)

    def add(self, candidates: np.ndarray, scores: np.ndarray) -> None:
        least = np.iinfo(np.int64).min if scores.dtype == np.int64 else -np.inf
        own = np.flatnonzero(np.isin(candidates, self.ids))
        scores[:, own] = np.where(self.ids[:, None] == candidates[own], least, scores[:, own])
        bar = np.where(self.full, self.last, least).astype(scores.dtype)
        if not self.full.all() and scores.shape[1] > self.k:
            bar = np.maximum(bar, np.partition(scores, -self.k, axis=1)[:, -self.k])
        i, j = np.divmod(np.flatnonzero(scores >= bar[:, None]), scores.shape[1])
        score, candidate = scores[i, j], candidates[j]
        better = (score > least) & (~self.full[i] | (score > self.last[i]) | (candidate < self.last_id[i]))
        if not better.any():
            return
        place = np.concatenate([self.place, i[better]])
        score = np.concatenate([self.score, score[better].astype(np.int64)])
        candidate = np.concatenate([self.candidate, candidate[better]])
        order = np.lexsort([candidate, -score, place])
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        order, place, rank = order[rank < self.k], place[rank < self.k], rank[rank < self.k]
        self.place, self.score, self.candidate = place, score[order], candidate[order]
        end = rank == self.k - 1
        self.full[place[end]], self.last[place[end]], self.last_id[place[end]] = True, self.score[end], self.candidate[end]

    def found(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[self.place], self.candidate, self.score)], names=["query_id", "vec_id", "score"])


def _pick(k: int):
    """The best candidates of each query among the cells that the task sees."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best = None, []
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                (ids, a), (candidates, b) = _side(row, "query"), _side(row, "candidate")
                if row["query"] != cell:
                    yield from (x.found() for x in best)
                    cell, best = row["query"], [_Best(ids[i : i + BLOCK], k) for i in range(0, len(ids), BLOCK)]
                width = min(a.shape[1], b.shape[1])
                most = float(np.abs(a.astype(float)).max(initial=0)) * float(np.abs(b.astype(float)).max(initial=0)) * width
                # Whole numbers of this size are exact as floats, and those multiply faster.
                kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
                a, b = a[:, :width].astype(kind), b[:, :width].astype(kind).T
                for i, block in enumerate(best):
                    block.add(candidates, a[i * BLOCK : (i + 1) * BLOCK] @ b)
        yield from (x.found() for x in best)

    return work


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query its ``k`` candidates
    with the highest inner products, ties to the smaller id; all, if fewer.

    Both tables hold ``id`` and ``vector`` (longs). A candidate with the query's
    own id never counts. A repeated query is answered once; repeated
    candidates are candidates each. No queries or candidates give no rows.
    """
    q = _cells(queries.dropDuplicates(["id"]), QUERY_CELL, "query", 1)
    c = _cells(candidates, CANDIDATE_CELL, "candidate", TASK_CELLS)
    # Every partition of one side meets every one of the other. Without the hint
    # Spark may broadcast a side, which passes it whole through the driver.
    pairs = q.hint("shuffle_replicate_nl").crossJoin(c)
    found = pairs.mapInArrow(_pick(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
