"""Similarity join of texts by the Jaccard index of their word n-grams.

MinHash signatures are cut into bands; texts that agree in a band meet. The number of
rows in a band and of bands follows from the similarity asked for and the target recall.
Every pair that meets is then verified on its full n-gram sets, so no link is wrong.

Texts with equal n-gram sets are joined as one with a weight. Texts that meet, directly
or through others, form a cluster whose n-gram sets are sent out once. Pairs are compared
inside a task and only counted there. A cluster larger than BLOCK_TEXTS is compared in
blocks, two at a time, so a task's memory is bounded however many near copies there are.

Words are what white space separates, in lower case. A text with fewer words than an
n-gram has one n-gram of all its words. Null and empty texts link with nothing. Repeated
rows are documents of their own, linked as copies. N-grams and sets are compared by
64-bit hashes.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from queuemetrics.llm.common import by_group, groups_for, list_array, mix, once, staged, texts_of
from queuemetrics.llm.components import connected_components

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.999
MOST_HASHES = 128
BLOCK_TEXTS = 1_000
BATCH_GRAMS = 100_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


def choose_bands(similarity: float, recall: float, most_hashes: int = MOST_HASHES) -> tuple[int, int]:
    """Bands and rows: the most selective bands that still reach ``recall`` at ``similarity``."""
    best = (1, 1)
    for rows in range(1, most_hashes + 1):
        bands = int(np.ceil(np.log(1 - recall) / np.log1p(-(similarity**rows)))) if similarity < 1 else 1
        if bands * rows > most_hashes:
            break
        best = (bands, rows)
    return best


def ngrams(text: str, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct word n-grams of a text."""
    parts = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, parts), dtype=np.uint64, count=len(parts))
    grams = np.zeros(min(1, len(parts)) if len(parts) < words else len(parts) - words + 1, dtype=np.uint64)
    width = min(words, len(parts))
    for at in range(width):
        grams = grams * _ODD + hashes[at:at + len(grams)]
    return np.unique(mix(grams))


def band_hashes(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash for each band of the MinHash signature of each set; no set is empty."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2**63, size=bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    grams = np.concatenate(sets)
    first = np.cumsum([len(s) for s in sets]) - [len(s) for s in sets]
    out = np.zeros((len(sets), bands), dtype=np.uint64)
    for number, factor in enumerate(factors):
        band = number // rows
        out[:, band] = out[:, band] * _ODD + mix(np.minimum.reduceat(grams * factor, first) + np.uint64(number))
    return mix(out)


def _signatures(text: Column, words: int, bands: int, rows: int) -> Column:
    """The hash of each text's n-gram set (null if it has none) and its band hashes."""

    def sign(texts: pa.Array) -> pa.Array:
        sets = [ngrams(t, words) for t in texts_of(texts)]
        some = [i for i, s in enumerate(sets) if len(s)]
        hashes = np.zeros((len(sets), bands), dtype=np.uint64)
        run, size = [], 0
        for i in some:
            run.append(i)
            size += len(sets[i])
            if size >= BATCH_GRAMS or i == some[-1]:
                hashes[run] = band_hashes([sets[j] for j in run], bands, rows)
                run, size = [], 0
        empty = np.array([not len(s) for s in sets], dtype=bool)
        whole = np.array([xxh3_64_intdigest(s.tobytes()) for s in sets], dtype=np.uint64).view(np.int64)
        return pa.StructArray.from_arrays([
            pa.array(whole, mask=empty), list_array(hashes.view(np.int64).ravel(), np.full(len(sets), bands), pa.int64())],
            names=["set", "bands"])

    return once(sign, "struct<set:bigint,bands:array<bigint>>")(text)


def compare(sets: list[np.ndarray], bands: np.ndarray, side: np.ndarray, similarity: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the later ones that are similar to it.

    Only pairs that agree in a band are looked at, and if there are two sides (0 and 1),
    only pairs across.
    """
    sizes = np.array([len(s) for s in sets])
    distinct, numbers = np.unique(np.concatenate(sets), return_inverse=True)
    numbered = np.split(numbers, np.cumsum(sizes)[:-1])
    held = np.zeros(len(distinct), dtype=bool)
    two_sides = side.any()
    for at in range(len(sets) - 1):
        later = (bands[at + 1:] == bands[at]).any(axis=1)
        later &= np.minimum(sizes[at + 1:], sizes[at]) >= similarity * np.maximum(sizes[at + 1:], sizes[at])
        if two_sides:
            later &= side[at + 1:] != side[at]
        others = np.flatnonzero(later) + at + 1
        if not len(others):
            continue
        held[numbered[at]] = True
        first = np.cumsum(sizes[others]) - sizes[others]
        shared = np.add.reduceat(held[np.concatenate([numbered[o] for o in others])], first, dtype=np.int64)
        held[numbered[at]] = False
        yield at, others[shared >= similarity * (sizes[at] + sizes[others] - shared) - 1e-9]


def _verify(words: int, similarity: float):
    def verify(table: pa.Table) -> pa.Table:
        """Links of each set within this task, and a set that it is joined with."""
        table = table.sort_by([("cluster", "ascending"), ("set", "ascending")])
        ids, weight, cluster, side = (table.column(c).to_numpy() for c in ("set", "weight", "cluster", "side"))
        bands = np.array(table.column("bands").to_pylist(), dtype=np.int64)
        texts = table.column("text")
        links = np.zeros(len(ids), dtype=np.int64)
        joined = np.arange(len(ids))

        def root(i: int) -> int:
            while joined[i] != i:
                joined[i] = joined[joined[i]]
                i = joined[i]
            return i

        starts = np.flatnonzero(np.r_[True, cluster[1:] != cluster[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(ids)]):
            sets = [ngrams(t.as_py(), words) for t in texts[start:end]]
            for at, others in compare(sets, bands[start:end], side[start:end], similarity):
                links[start + at] += weight[start + others].sum()
                links[start + others] += weight[start + at]
                for other in np.unique(joined[start + others]):
                    a, b = sorted((root(start + at), root(int(other))))
                    joined[b] = a
        return pa.table({"set": ids, "links": links, "joined": ids[[root(i) for i in range(len(ids))]]})

    return verify


def similar_texts(docs: DataFrame, id: str, text: str, words: int = WORDS, similarity: float = SIMILARITY,
                  recall: float = RECALL) -> DataFrame:
    """One row for each document: its ``id``, ``row_key``, ``class_id``, ``n_links`` and ``kept_key``.

    Documents belong to a class if links lead from one to the other. ``class_id`` is the
    smallest id in the class and ``n_links`` counts the other documents a document is
    similar to. ``row_key`` (see ``row_key``) names the row, ``kept_key`` that of the
    document to keep of its class.
    """
    bands, rows = choose_bands(similarity, recall)
    signed = staged(docs.select(
        F.col(id).alias("id"), row_key(id, text).alias("row_key"), _signatures(F.col(text), words, bands, rows).alias("s"),
    ).select("id", "row_key", "s.*"), "signatures")
    sets = staged(signed.where("set is not null").groupBy("set").agg(
        F.min(F.struct("id", "row_key")).alias("first"), F.count("*").alias("weight"), F.first("bands").alias("bands")), "sets")

    banded = sets.select("set", F.posexplode("bands").alias("band", "hash"))
    meeting = banded.groupBy("band", "hash").agg(F.min("set").alias("b"), F.max("set").alias("other")).where("b <> other")
    near = banded.join(meeting, ["band", "hash"]).select(F.col("set").alias("a"), "b")
    clusters = connected_components(near).withColumnRenamed("node", "set").withColumnRenamed("component", "cluster")

    # Large clusters are compared block by block; small ones share a task.
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("size"))
    members = sets.join(clusters, "set").join(sizes, "cluster")
    tasks = groups_for(clusters.count(), BLOCK_TEXTS)
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS)
    block = F.pmod(F.xxhash64("set"), blocks)
    other = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    members = members.withColumn("block", block).withColumn("other", other).select(
        "set", "weight", "bands", "cluster", F.col("first.row_key").alias("row_key"),
        F.when(F.col("size") <= BLOCK_TEXTS, F.pmod(F.xxhash64("cluster"), F.lit(tasks)).cast("string")).otherwise(
            F.concat_ws("-", "cluster", F.least("block", "other"), F.greatest("block", "other"))).alias("task"),
        (F.col("block") > F.col("other")).cast("int").alias("side"))
    texts = docs.select(row_key(id, text).alias("row_key"), F.col(text).alias("text"))
    # Repeated rows share a key; one text is enough.
    found = staged(members.join(texts, "row_key").dropDuplicates(["task", "set"]).groupBy("task").applyInArrow(
        by_group(_verify(words, similarity)), "set long, links long, joined long"), "links")

    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("set <> joined").select(F.col("set").alias("a"), F.col("joined").alias("b")))
    labelled = sets.select("set", "first", "weight").join(groups.withColumnRenamed("node", "set"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    firsts = labelled.groupBy("component").agg(F.min("first").alias("kept"))
    classes = labelled.join(firsts, "component").join(links, "set", "left").select(
        "set", "kept", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    return signed.select("id", "row_key", "set").join(classes, "set", "left").select(
        "id", "row_key", F.coalesce("kept.id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("kept.row_key", "row_key").alias("kept_key"))


def row_key(id: str, text: str) -> Column:
    """Names a row by a hash of its id and text."""
    return F.xxhash64(F.col(id), F.col(text))


def keep_one(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` with only the document of the smallest id of each class of similar texts.

    Documents that are similar to no other stay. Of rows with the same id and text one stays.
    """
    found = similar_texts(docs, id, text)
    kept = found.where("row_key = kept_key").select(F.col("row_key").alias("__key")).distinct()
    return docs.withColumn("__key", row_key(id, text)).join(kept, "__key").dropDuplicates(["__key"]).select(*docs.columns)
