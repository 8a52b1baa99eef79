"""A document quality classifier trained by co-training on two views.

One classifier sees the content (which words and symbols occur, how much repeats), the
other the page metadata (source, language, size, and how lines and kinds of characters
are laid out). Each starts from the labelled documents. Over a few rounds each labels
those it is most sure of, among all unlabelled documents, for the other to learn from.
Both are then calibrated and combined on labelled documents that neither has seen.

Of the labelled documents at most ``LABELLED_ROWS`` are learnt from, drawn by a hash of
the id; every unlabelled document is scored in each round. Null and empty texts score 0. Without
labels of both kinds every other document scores 1: nothing is known against it.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Optional

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from queuemetrics.llm.common import list_array, once, staged

CONTENT_FEATURES = 1 << 16
METADATA_FEATURES = 1 << 12
LABELLED_ROWS = 12_000
ROUNDS = 3
# Pseudo-labels of each kind that a view hands over in a round, and how sure it must be.
HANDED_OVER = 300
SURE = 0.95
KEEP_FROM = 0.5

_parts = regex.compile(r"\w+|[^\w\s]+").findall
_KIND = np.array([0 if b >= 128 or chr(b).isalpha() and chr(b).islower() else 1 if chr(b).isalpha() else 2 if chr(b).isdigit()
                  else 3 if chr(b).isspace() else 4 for b in range(256)])


def _hashed(values, features: int) -> np.ndarray:
    return np.unique(np.fromiter((xxh3_64_intdigest(v) % features for v in values), dtype=np.int32))


def content_features(text: str) -> np.ndarray:
    """Numbers of the features that occur: words, runs of symbols, and how varied they are."""
    parts = _parts(text.lower())
    kinds = set(parts)
    size = int(np.log2(len(parts) + 1))
    return _hashed([*kinds, f" varied {size} {10 * len(kinds) // max(1, len(parts))}"], CONTENT_FEATURES)


def metadata_features(text: str, source: Optional[str], language: Optional[str]) -> np.ndarray:
    """Numbers of the features that hold: source, language, size and layout in coarse steps."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    shares = np.bincount(_KIND, weights=np.bincount(data, minlength=256), minlength=5) / max(1, len(data))
    lines = text.count("\n") + 1
    held = [f"source {source}", f"language {language}", f"size {int(np.log2(len(data) + 1))}",
            f"lines {int(np.log2(lines))}", f"line {int(np.log2(len(data) / lines + 1))}"]
    held += [f"share {kind} {int(25 * share)}" for kind, share in enumerate(shares)]
    return _hashed(held, METADATA_FEATURES)


class Logistic:
    """Logistic regression on rows that are lists of feature numbers."""

    def __init__(self, features: int):
        self.weights = np.zeros(features)
        self.bias = 0.0

    def fit(self, rows: list[np.ndarray], labels: np.ndarray, steps: int = 80, rate: float = 0.1, decay: float = 1e-4) -> "Logistic":
        self.weights[:], self.bias = 0, 0.0
        lengths = np.array([len(r) for r in rows])
        flat = np.concatenate(rows)
        # Both kinds weigh the same, however rare one is.
        weight = np.where(labels == 1, 0.5 / max(1, (labels == 1).sum()), 0.5 / max(1, (labels == 0).sum()))
        mean, square = np.zeros(len(self.weights) + 1), np.zeros(len(self.weights) + 1)
        for step in range(1, steps + 1):
            error = (1 / (1 + np.exp(-self.margins(rows, flat, lengths))) - labels) * weight
            slope = np.r_[np.bincount(flat, weights=np.repeat(error, lengths), minlength=len(self.weights)) + decay * self.weights, error.sum()]
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
            self.weights -= move[:-1]
            self.bias -= move[-1]
        return self

    def margins(self, rows: list[np.ndarray], flat: Optional[np.ndarray] = None, lengths: Optional[np.ndarray] = None) -> np.ndarray:
        """Log-odds of the rows; every row has at least one feature."""
        if not rows:
            return np.zeros(0)
        flat = np.concatenate(rows) if flat is None else flat
        lengths = np.array([len(r) for r in rows]) if lengths is None else lengths
        return np.add.reduceat(self.weights[flat], np.cumsum(lengths) - lengths) + self.bias


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights (and last a constant) that turn margins of the views into log-odds."""
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(inputs.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        curve = inputs.T @ (inputs * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(len(weights))
        weights -= np.linalg.solve(curve, inputs.T @ (chance - labels) + 1e-2 * weights)
    return weights


@dataclass
class QualityModel:
    views: list[Logistic]
    mixed: np.ndarray

    def score(self, rows: list[list[np.ndarray]]) -> np.ndarray:
        margins = np.column_stack([np.clip(v.margins(r), -20, 20) for v, r in zip(self.views, rows)])
        return 1 / (1 + np.exp(-np.clip(margins @ self.mixed[:-1] + self.mixed[-1], -30, 30)))


def _features(text: Column, source: Column, language: Column) -> Column:
    def both(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
        given = list(zip(texts.to_pylist(), sources.to_pylist(), languages.to_pylist()))
        views = [[content_features(t) for t, _, _ in given], [metadata_features(*x) for x in given]]
        return pa.StructArray.from_arrays([
            list_array(np.concatenate(v or [np.empty(0, np.int32)]), np.array([len(r) for r in v], dtype=np.int64), pa.int32())
            for v in views], names=["content", "metadata"])

    return once(both, "struct<content:array<int>,metadata:array<int>>")(text, source, language)


def _rows_of(lists: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The lists of an Arrow column, each as numbers."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return np.split(lists.flatten().to_numpy(), np.cumsum(np.diff(lists.offsets.to_numpy()))[:-1]) if len(lists) else []


def _believed(rows: DataFrame, known: DataFrame, models: list[Logistic]) -> DataFrame:
    """Documents without a label of which a view is SURE, once for each ``view``, with its ``kind`` and ``belief``.

    Features are scored where they are read; only ids, prints and beliefs meet the labels.
    """
    def odds(content: pa.Array, metadata: pa.Array) -> pa.Array:
        margins = [model.margins(_rows_of(lists)) for model, lists in zip(models, (content, metadata))]
        return pa.array(list(np.column_stack(margins)), type=pa.list_(pa.float64()))

    scored = rows.select("id", "print", once(odds, "array<double>")("content", "metadata").alias("odds"))
    believed = scored.select("id", "print", F.posexplode("odds").alias("view", "odds")).select(
        "id", "print", "view", (F.col("odds") > 0).cast("int").alias("kind"), F.abs("odds").alias("belief"))
    return believed.where(F.col("belief") >= float(np.log(SURE / (1 - SURE)))).join(known, "id", "left_anti")


def _surest(rows: DataFrame, known: DataFrame, models: list[Logistic], most: int) -> pa.Table:
    """Unlabelled documents that a view is SURE of, the ``most`` surest of each ``view`` and ``kind``.

    Documents with equal features count once, so that copies do not crowd out others.
    """
    sure = _believed(rows, known, models).groupBy("view", "kind", "print").agg(
        F.min("id").alias("id"), F.max("belief").alias("belief"))
    place = F.row_number().over(Window.partitionBy("view", "kind").orderBy(F.desc("belief"), "print"))
    best = sure.withColumn("place", place).where(F.col("place") <= most)
    # At most ``most`` rows for each of two views and two kinds.
    return rows.join(F.broadcast(best), ["id", "print"]).dropDuplicates(["view", "kind", "print"]).select(
        "view", "kind", "place", "print", "content", "metadata").toArrow().sort_by("place")


def learn_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
                  language: str = "lang") -> Optional[QualityModel]:
    """Learn from ``docs`` and a table of ``id`` and ``label`` (1 for good, 0 for bad).

    Contradicting labels of an id count as bad. None if one kind of label is missing.
    """
    known = labels.groupBy(F.col(id).alias("id")).agg(F.min("label").alias("label")).dropna()
    named = docs.where((F.length(text) > 0) & F.col(id).isNotNull()).select(
        F.col(id).alias("id"), _features(F.col(text), F.col(source).cast("string"), F.col(language).cast("string")).alias("f"))
    rows = staged(named.select("id", "f.*"), "quality-features").withColumn("print", F.xxhash64("content", "metadata"))
    # The sample is drawn from ids alone, so that only its features leave the scan.
    sample = rows.select("id").distinct().join(known, "id").orderBy(F.xxhash64("id")).limit(LABELLED_ROWS)
    given = rows.join(F.broadcast(sample), "id").dropDuplicates(["id"]).toArrow().sort_by("id")
    label = given.column("label").to_numpy()
    views = [_rows_of(given.column(c)) for c in ("content", "metadata")]

    every = np.arange(len(label))
    held, seen = every[::4], np.setdiff1d(every, every[::4])
    if any(len(set(label[part].tolist())) < 2 for part in (held, seen)):
        return None
    models = [Logistic(CONTENT_FEATURES), Logistic(METADATA_FEATURES)]
    # What each view learns from: the features it sees and the label.
    learnt = [[(rows[i], label[i]) for i in seen] for rows in views]
    handed: list[set[int]] = [set(), set()]
    for turn in range(ROUNDS + 1):
        for model, examples in zip(models, learnt):
            model.fit([features for features, _ in examples], np.array([kind for _, kind in examples], dtype=np.float64))
        if turn == ROUNDS:
            break
        # Beyond those a view has handed over before, there are still HANDED_OVER of each kind.
        surest = _surest(rows, known, models, HANDED_OVER * (2 * turn + 1))
        seen_by = [_rows_of(surest.column(c)) for c in ("content", "metadata")]
        new = np.zeros((2, 2), dtype=int)
        for at, (view, kind, document) in enumerate(zip(*(surest.column(c).to_pylist() for c in ("view", "kind", "print")))):
            if document not in handed[view] and new[view, kind] < HANDED_OVER:
                handed[view].add(document)
                learnt[1 - view].append((seen_by[1 - view][at], kind))
                new[view, kind] += 1
        if not new.any():
            break
    margins = np.column_stack([np.clip(m.margins([views[v][i] for i in held]), -20, 20) for v, m in enumerate(models)])
    return QualityModel(models, _calibrate(margins, label[held].astype(np.float64)))


def quality_score(text: Column, source: Column, language: Column, model: Optional[QualityModel]) -> Column:
    """Probability that each document is good; 0 for null and empty texts."""

    def score(texts: pa.Array, sources: pa.Array, languages: pa.Array) -> pa.Array:
        given = list(zip(texts.to_pylist(), sources.to_pylist(), languages.to_pylist()))
        some = np.flatnonzero([bool(t) for t, _, _ in given])
        out = np.zeros(len(given))
        if model is None:
            out[some] = 1.0
        elif len(some):
            out[some] = model.score([[content_features(given[i][0]) for i in some], [metadata_features(*given[i]) for i in some]])
        return pa.array(out)

    return once(score, "double")(text, source.cast("string"), language.cast("string"))
