"""Exact top-k search by inner product with a pivot table.

The distances of every vector to a set of pivots are computed once. By the triangle
inequality, the largest difference between a query's and a candidate's distance to the
same pivot is a lower bound on their distance, and with the norms that bounds the inner
product from above. Each query takes candidates in order of this bound and stops when no
bound left can reach its k-th best score, so the result is exact.

Queries and candidates meet in blocks of bounded size. Each pair of blocks hands on k
candidates a query; the best k of those are the answer. Ties go to the smaller id.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from queuemetrics.llm.common import groups_for, staged
from queuemetrics.llm.vectors import matrix

PIVOTS = 32
PIVOT_SAMPLE = 2_000
QUERY_BLOCK = 1_024
CANDIDATE_BLOCK = 8_192


def choose_pivots(sample: np.ndarray, pivots: int = PIVOTS) -> np.ndarray:
    """Vectors of the sample that lie far from each other."""
    chosen = [int(np.linalg.norm(sample - sample.mean(axis=0), axis=1).argmax())]
    apart = np.linalg.norm(sample - sample[chosen[0]], axis=1)
    while len(chosen) < min(pivots, len(sample)):
        chosen.append(int(apart.argmax()))
        apart = np.minimum(apart, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    square = (vectors**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.sqrt(np.maximum(square, 0))


def _blocks(rows: DataFrame, blocks: int, name: str, pivots: np.ndarray) -> DataFrame:
    """One row for each block: ids, vectors and the pivot table, packed."""
    width = pivots.shape[1]

    def pack(table: pa.Table) -> pa.Table:
        ids, vectors = table.column("id").to_numpy(), matrix(table.column("vector"), width)
        packed = [x.tobytes() for x in (ids, vectors, _distances(vectors, pivots))]
        return pa.table({name: table.column(name)[:1], **{f"{name}_{k}": pa.array([v], type=pa.binary())
                                                          for k, v in zip(("ids", "vectors", "table"), packed)}})

    dealt = rows.withColumn(name, F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    return dealt.groupBy(name).applyInArrow(pack, f"{name} int, {name}_ids binary, {name}_vectors binary, {name}_table binary")


def search_block(queries, candidates, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and ids and scores of the best ``k`` candidates of the block.

    Both sides are (ids, vectors, pivot table).
    """
    ids, vectors, table = candidates
    table = np.ascontiguousarray(table.T)
    norms = (vectors**2).sum(axis=1)
    for query, vector, to_pivots in zip(*queries):
        apart = np.zeros(len(ids))
        for distances, own in zip(table, to_pivots):
            np.maximum(apart, np.abs(distances - own), out=apart)
        norm = vector @ vector
        # A little slack keeps rounding from cutting off a tie.
        bound = (norm + norms - apart**2) / 2 + 1e-9 * (norm + norms) + 1e-9
        bound[ids == query] = -np.inf
        order = np.argsort(-bound)
        best_ids, best = np.empty(0, dtype=ids.dtype), np.empty(0)
        at, step = 0, 4 * k
        while at < len(order) and bound[order[at]] > -np.inf and (len(best) < k or bound[order[at]] >= best[-1]):
            taken = order[at:at + step]
            taken = taken[bound[taken] > -np.inf]
            all_ids, scores = np.r_[best_ids, ids[taken]], np.r_[best, vectors[taken] @ vector]
            first = np.lexsort((all_ids, -scores))[:k]
            best_ids, best = all_ids[first], scores[first]
            at, step = at + step, 2 * step
        yield query, best_ids, best


def top_k(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """The ``k`` rows with the highest inner product with each query, but for itself.

    ``vectors`` has an ``id`` (long, unique) and a ``vector`` (array<double>). Returns
    ``query_id``, ``rank`` (from 1), ``id`` and ``score``. An empty table gives no rows.
    """
    vectors = staged(vectors.select("id", "vector"), "vectors")
    rows, width, queries = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1)), F.count(F.when(is_query, 1))).first()
    sample = vectors.orderBy(F.xxhash64("id")).limit(PIVOT_SAMPLE).toArrow()
    pivots = choose_pivots(matrix(sample.column("vector"), width)) if rows else np.zeros((1, width))
    query_blocks = groups_for(queries, QUERY_BLOCK)
    asked = _blocks(vectors.where(is_query), query_blocks, "q", pivots)
    held = _blocks(vectors, groups_for(rows, CANDIDATE_BLOCK), "c", pivots)
    pairs = held.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).join(asked, "q")

    def unpack(row: dict, name: str):
        ids = np.frombuffer(row[f"{name}_ids"], dtype=np.int64)
        return ids, *(np.frombuffer(row[f"{name}_{part}"]).reshape(len(ids), -1) for part in ("vectors", "table"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = list(search_block(unpack(row, "q"), unpack(row, "c"), k))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]).astype(np.int64)),
                    pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_id", "id", "score"])

    found = pairs.mapInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
