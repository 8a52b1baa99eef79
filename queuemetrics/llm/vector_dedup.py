"""Near-duplicate vectors by searching a robust-pruned neighbour graph.

Equal vectors are first merged into one with a weight. The rest go into the shards of
their nearest cluster centres, several each, so that shards overlap. In each shard every
vector gets edges to near vectors in varied directions (robust pruning); a vector's edges
from all its shards are then united. Every vector is looked up in its shards by greedy
search from the medoid; from what that finds, and from the vector itself, the search expands
to all vectors within range. Pairs it finds are verified in double precision, so a link is
never wrong, and a sample is compared with brute force: if too few links were found, the
build is repeated with more overlap. The sample grows until it holds enough vectors with
links outside large groups. Where links are too rare for that, neighbours within range are
planted beside sampled vectors and must be found too. They weigh nothing and join nothing.

Null, zero and non-finite vectors link with nothing. Rows that repeat an id are one vector.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import groups_for, once, staged
from queuemetrics.llm.components import connected_components
from queuemetrics.llm.vectors import matrix, usable_vectors

SHARD_ROWS = 2_000
SAMPLE = 20_000
OVERLAP = 2
CANDIDATES = 64
DEGREE = 20
ALPHA = 1.2
BEAM = 24
# Vectors in the first part of the audit, and how many with few links it looks for (or plants).
AUDITED = 1_000
AUDITED_LINKED = 200
MANY_LINKS = 50
LEAST_RECALL = 0.95
PAIR_CHUNK = 200_000


def cluster_centres(sample: np.ndarray, centres: int, rounds: int = 8) -> np.ndarray:
    """Directions of ``centres`` clusters of unit vectors."""
    rng = np.random.default_rng(0)
    chosen = sample[rng.choice(len(sample), size=min(centres, len(sample)), replace=False)]
    for _ in range(rounds):
        own = (sample @ chosen.T).argmax(axis=1)
        sums = np.stack([np.bincount(own, weights=column, minlength=len(chosen)) for column in sample.T], axis=1)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        chosen = np.where(norms > 0, sums / np.maximum(norms, 1e-12), chosen)
    return chosen


def _nearest_centres(vector: Column, centres: np.ndarray, overlap: int) -> Column:
    def nearest(vectors: pa.Array) -> pa.Array:
        near = np.argsort(-(matrix(vectors, centres.shape[1]) @ centres.T), axis=1, kind="stable")[:, :overlap]
        return pa.array(list(near.astype(np.int32)), type=pa.list_(pa.int32()))

    return once(nearest, "array<int>")(vector)


def robust_prune(unit: np.ndarray) -> np.ndarray:
    """Up to DEGREE neighbours of each unit vector, -1 where there are fewer.

    Takes the nearest candidate, drops those that lie much nearer to it than to the
    vector itself, and goes on with the nearest one left.
    """
    rows = len(unit)
    width = min(CANDIDATES, rows - 1)
    out = np.full((rows, DEGREE), -1, dtype=np.int32)
    if width < 1:
        return out
    for start in range(0, rows, 500):
        own = np.arange(start, min(start + 500, rows))
        alike = unit[own] @ unit.T
        alike[np.arange(len(own)), own] = -2
        near = np.argpartition(-alike, width - 1, axis=1)[:, :width]
        near = np.take_along_axis(near, np.argsort(-np.take_along_axis(alike, near, axis=1), axis=1), axis=1)
        apart = np.sqrt(np.maximum(0, 2 - 2 * np.take_along_axis(alike, near, axis=1)))
        left = np.ones(near.shape, dtype=bool)
        for edge in range(DEGREE):
            some = np.flatnonzero(left.any(axis=1))
            if not len(some):
                break
            pick = near[some, left[some].argmax(axis=1)]
            out[own[some], edge] = pick
            between = np.einsum("ijk,ik->ij", unit[near[some]], unit[pick])
            left[some] &= ALPHA * np.sqrt(np.maximum(0, 2 - 2 * between)) > apart[some]
            left[some] &= near[some] != pick[:, None]
    return out


def range_search(unit: np.ndarray, edges: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, found) within ``cosine``, each vector being a query.

    All queries step together: a greedy beam search from the medoid, then an expansion
    over the neighbours of everything in range.
    """
    rows = len(unit)
    seen = np.zeros((rows, rows), dtype=bool)
    medoid = int((unit @ unit.mean(axis=0)).argmax())
    every = np.arange(rows)
    beam = np.full((rows, BEAM), -1, dtype=np.int64)
    score = np.full((rows, BEAM), -2.0)
    open_ = np.zeros((rows, BEAM), dtype=bool)
    beam[:, 0], score[:, 0], open_[:, 0] = medoid, unit @ unit[medoid], True
    seen[:, medoid] = True
    hits = [(every, np.full(rows, medoid), score[:, 0].copy())]
    active = every
    while len(active):
        place = np.where(open_[active], score[active], -3).argmax(axis=1)
        open_[active, place] = False
        near = edges[beam[active, place]]
        fresh = (near >= 0) & ~seen[active[:, None], near]
        row, column = np.nonzero(fresh)
        query, found = active[row], near[row, column]
        alike = np.einsum("ij,ij->i", unit[query], unit[found])
        seen[query, found] = True
        hits.append((query, found, alike))
        more = np.full(near.shape, -2.0)
        more[row, column] = alike
        all_scores = np.concatenate([score[active], more], axis=1)
        all_nodes = np.concatenate([beam[active], near], axis=1)
        all_open = np.concatenate([open_[active], fresh], axis=1)
        top = np.argsort(-all_scores, axis=1, kind="stable")[:, :BEAM]
        score[active], beam[active], open_[active] = (np.take_along_axis(x, top, axis=1) for x in (all_scores, all_nodes, all_open))
        active = active[open_[active].any(axis=1)]
    query, found, alike = (np.concatenate(x) for x in zip(*hits))
    near = alike >= cosine
    # A vector's own edges lead to its nearest ones, also where the beam did not get there.
    missed = np.flatnonzero(~seen[every, every])
    seen[missed, missed] = True
    results = [(np.r_[query[near], missed], np.r_[found[near], missed])]
    frontier = results[0]
    while len(frontier[0]):
        new = []
        for start in range(0, len(frontier[0]), PAIR_CHUNK // DEGREE):
            query, node = (x[start:start + PAIR_CHUNK // DEGREE] for x in frontier)
            near = edges[node]
            row, column = np.nonzero((near >= 0) & ~seen[query[:, None], near])
            pairs = np.unique(query[row].astype(np.int64) * rows + near[row, column])
            query, found = pairs // rows, pairs % rows
            seen[query, found] = True
            close = np.einsum("ij,ij->i", unit[query], unit[found]) >= cosine
            new.append((query[close], found[close]))
        frontier = tuple(np.concatenate(x) for x in zip(*new))
        results.append(frontier)
    return tuple(np.concatenate(x) for x in zip(*results))


def _build(table: pa.Table) -> pa.Table:
    """Edges of one shard as ids."""
    ids = table.column("id").to_numpy()
    vectors = table.column("vector")
    edges = robust_prune(matrix(vectors, len(vectors[0])))
    lists = [ids[row[row >= 0]] for row in edges]
    return pa.table({"id": ids, "near": pa.array(lists, type=pa.list_(pa.int64()))})


def _search(cosine: float):
    def search(table: pa.Table) -> pa.Table:
        """Links that this shard counts for each of its vectors, and a vector it is joined with."""
        table = table.sort_by("id")
        ids, weight = table.column("id").to_numpy(), table.column("weight").to_numpy()
        vectors = table.column("vector")
        unit = matrix(vectors, len(vectors[0]))
        lists = [np.asarray(x, dtype=np.int64) for x in table.column("near").to_pylist()]
        lengths = np.array([len(x) for x in lists])
        flat = np.concatenate(lists)
        place = np.minimum(np.searchsorted(ids, flat), len(ids) - 1)
        # Edges may lead to vectors that are only in another shard of this one's.
        edges = np.full((len(ids), max(1, lengths.max())), -1, dtype=np.int64)
        edges[np.repeat(np.arange(len(ids)), lengths), np.arange(len(flat)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = \
            np.where(ids[place] == flat, place, -1)
        query, found = range_search(unit, edges, cosine)
        pairs = np.unique(np.minimum(query, found) * len(ids) + np.maximum(query, found))
        a, b = pairs // len(ids), pairs % len(ids)
        a, b = a[a != b], b[a != b]
        # Two vectors may share several shards; the first of those counts their link.
        shards = np.array(table.column("shards").to_pylist())
        common = np.where((shards[a][:, :, None] == shards[b][:, None, :]).any(axis=2), shards[a], np.iinfo(np.int32).max)
        counts = common.min(axis=1) == table.column("shard")[0].as_py()
        links = np.bincount(a[counts], weights=weight[b[counts]], minlength=len(ids))
        links += np.bincount(b[counts], weights=weight[a[counts]], minlength=len(ids))
        real = (weight[a] > 0) & (weight[b] > 0)
        a, b = a[real], b[real]
        joined = np.arange(len(ids))
        while True:
            before = joined.copy()
            np.minimum.at(joined, a, joined[b])
            np.minimum.at(joined, b, joined[a])
            joined = joined[joined]
            if (joined == before).all():
                break
        return pa.table({"id": ids, "links": links.astype(np.int64), "joined": ids[joined]})

    return search


def planted_neighbours(unit: np.ndarray, cosine: float) -> np.ndarray:
    """For each unit vector another one in a random direction, with a cosine between ``cosine`` and 1."""
    rng = np.random.default_rng(1)
    aside = rng.normal(size=unit.shape)
    aside -= np.einsum("ij,ij->i", aside, unit)[:, None] * unit
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    alike = rng.uniform(cosine, 1, size=(len(unit), 1))
    return alike * unit + np.sqrt(1 - alike**2) * aside


def _true_links(points: DataFrame, sample: pa.Table, width: int, cosine: float) -> tuple[pa.Table, bool]:
    """``id`` and ``n``, the true number of links, of sampled vectors that have any.

    Takes ever larger parts of the sample until AUDITED_LINKED vectors with few links
    were seen, and says whether they were.
    """
    ids, unit = sample.column("id").to_numpy(), matrix(sample.column("vector"), width)
    parts, few, start, size = [], 0, 0, AUDITED
    while start < len(ids) and few < AUDITED_LINKED:
        asked, vectors = ids[start:start + size], unit[start:start + size]

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(len(asked))
            for batch in batches:
                own, them, weight = matrix(batch.column(1), width), batch.column(0).to_numpy(), batch.column(2).to_numpy()
                for at in range(0, len(asked), 500):
                    near = (own @ vectors[at:at + 500].T >= cosine) & (them[:, None] != asked[at:at + 500])
                    sums[at:at + 500] += weight @ near
            some = sums > 0
            yield pa.RecordBatch.from_arrays([pa.array(asked[some]), pa.array(sums[some])], names=["id", "n"])

        true = points.select("id", "vector", "weight").mapInArrow(count, "id long, n double")
        parts.append(true.groupBy("id").agg(F.sum("n").alias("n")).toArrow())
        few += int((parts[-1].column("n").to_numpy() <= MANY_LINKS).sum())
        start, size = start + size, 2 * size
    return pa.concat_tables(parts), few >= AUDITED_LINKED


def _recall(true: DataFrame, links: DataFrame) -> float:
    """Share of its true links that was found for a vector on average.

    The lower one of the shares for vectors with few and with many links, so that large
    groups do not hide the loss of pairs.
    """
    share = F.least(F.coalesce("links", F.lit(0)) / F.col("n"), F.lit(1.0))
    return true.join(links, "id", "left").groupBy(F.col("n") > MANY_LINKS).agg(F.avg(share).alias("share")).agg(F.min("share")).first()[0]


def near_duplicates(table: DataFrame, id: str, vector: str, cosine: float) -> DataFrame:
    """One row per id: ``n_links``, ``component_id`` (smallest linked id) and ``kept``.

    Also ``recall``, the share of true links that was found for sampled and planted vectors.
    """
    size = lambda v: F.sqrt(F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x))
    usable = usable_vectors(table, id, vector).withColumn("size", size(F.col("vector"))).where("size > 0")
    unit = staged(usable.select("id", F.expr("transform(vector, x -> x / size)").alias("vector")), "unit-vectors")
    points = staged(unit.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("weight")), "points")
    copies = unit.join(points.where("weight > 1").withColumnRenamed("id", "first"), "vector").select("id", "first", "weight")
    rows, width, least = points.agg(F.count("*"), F.max(F.size("vector")), F.min("id")).first()

    recall, links = 1.0, None
    if rows:
        sample = points.select("id", "vector").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
        audited, enough = _true_links(points, sample, width, cosine)
        if not enough:
            near = planted_neighbours(matrix(sample.column("vector")[:AUDITED_LINKED], width), cosine)
            planted = pa.table({"id": least - 1 - np.arange(len(near)), "vector": pa.array(list(near))})
            audited = pa.concat_tables([audited, _true_links(points, planted, width, cosine)[0]])
            points = points.unionByName(table.sparkSession.createDataFrame(planted).withColumn("weight", F.lit(0).cast("long")))
        true = table.sparkSession.createDataFrame(audited)
        overlap = OVERLAP
    while rows:
        count = groups_for(rows * overlap, SHARD_ROWS)
        centres = cluster_centres(matrix(sample.column("vector"), width), count)
        padded = F.expr(f"concat(vector, array_repeat(0D, {width} - size(vector)))").alias("vector")
        shards = staged(points.select("id", padded, "weight").withColumn(
            "shards", _nearest_centres(F.col("vector"), centres, overlap)), "shards")
        dealt = shards.withColumn("shard", F.explode("shards"))
        edges = dealt.groupBy("shard").applyInArrow(_build, "id long, near array<long>")
        united = edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
        found = staged(dealt.join(united, "id").groupBy("shard").applyInArrow(
            _search(cosine), "id long, links long, joined long"), "found")
        links = found.groupBy("id").agg(F.sum("links").alias("links"))
        recall = _recall(true, links)
        if recall >= LEAST_RECALL or overlap >= len(centres):
            break
        overlap *= 2

    ids = table.select(F.col(id).alias("id")).distinct()
    if links is None:
        return ids.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").cast("long").alias("component_id"),
                          F.lit(True).alias("kept"), F.lit(recall).cast("double").alias("recall"))
    pairs = found.select(F.col("id").alias("a"), F.col("joined").alias("b")).union(copies.select("id", "first"))
    groups = connected_components(pairs.where("a <> b"))
    # A copy has the links of the vector it equals, and one to each other copy.
    first = ids.join(copies, "id", "left").withColumn("first", F.coalesce("first", "id"))
    linked = first.join(links.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "id")
    return linked.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("weight") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"), F.lit(recall).cast("double").alias("recall"))
