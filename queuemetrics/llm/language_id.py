"""Language identification with error-correcting output codes.

Each language gets a codeword of bits that differ between languages in many places.
For each bit, a binary classifier over hashed byte trigrams (log-odds of the trigram
under the two sides of the bit) says how strongly a text speaks for a one. A text is
given the language whose codeword has the least logistic loss against all bits, so
several wrong bits are outvoted. Trigram frequencies come from all labelled rows.

A text that is null or has no letter is ``und`` (undetermined) with score 0; so is
every text when no row is labelled. A text between two languages keeps the nearer one
and is flagged ``ambiguous``.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator, Optional

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import once, small_batches

UNDETERMINED = "und"
FEATURES = 1 << 13
SMOOTHING = 0.5
# Evidence of a long text counts as that of so many trigrams of its average.
MOST_EVIDENCE = 200
# Below this share for the best language a text is ambiguous.
CERTAIN = 0.6
CHUNK_BYTES = 1 << 22
CHUNK_TEXTS = 128

# Bytes as the classifiers see them: ASCII letters in lower case, other ASCII as a space.
_SEEN = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else 32 if b < 128 else b for b in range(256)], dtype=np.uint32)
_letter = regex.compile(r"\p{L}").search


def _trigrams(data: bytes) -> np.ndarray:
    """Hashed trigrams of a text; runs of non-letters count as one space."""
    seen = _SEEN[np.frombuffer(b" " + data + b" ", dtype=np.uint8)]
    seen = seen[np.r_[True, (seen[1:] != 32) | (seen[:-1] != 32)]]
    grams = (seen[:-2] << 16) | (seen[1:-1] << 8) | seen[2:]
    return ((grams * np.uint32(2654435761)) >> np.uint32(19)).astype(np.int64)


def _chunks(texts: list[Optional[str]]) -> Iterator[np.ndarray]:
    """Trigram counts of texts, a row each, for some texts at a time."""
    for at in range(0, len(texts), CHUNK_TEXTS):
        chunk = texts[at:at + CHUNK_TEXTS]
        counts = np.zeros((len(chunk), FEATURES), dtype=np.float32)
        for row, text in enumerate(chunk):
            data = (text or "").encode("utf-8")
            for start in range(0, len(data), CHUNK_BYTES):
                grams = _trigrams(data[start:start + CHUNK_BYTES + 2])
                counts[row] += np.bincount(grams, minlength=FEATURES)
        yield counts


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in small_batches(batches):
        languages = np.array(batch.column(1).to_pylist(), dtype=object)
        at = 0
        for counts in _chunks(batch.column(0).to_pylist()):
            own = languages[at:at + len(counts)]
            for language in set(own):
                held = sums.setdefault(language, np.zeros(FEATURES))
                held += counts[own == language].sum(axis=0, dtype=np.float64)
            at += len(counts)
    for language, counts in sums.items():
        gram = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(gram)), pa.array(gram.astype(np.int32)), pa.array(counts[gram])], ["language", "gram", "n"])


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """A row of +1 and -1 for each language; rows differ in as many places as a search finds."""
    if languages < 2:
        return np.ones((languages, 1))
    bits = max(15, int(np.ceil(6 * np.log2(languages))))
    rng = np.random.default_rng(seed)
    best, apart = None, -1
    for _ in range(300):
        codes = rng.choice([-1.0, 1.0], size=(languages, bits))
        # A bit that is the same for all languages tells nothing.
        codes[rng.integers(languages), np.abs(codes.sum(axis=0)) == languages] *= -1
        distance = (bits - codes @ codes.T) / 2
        least = distance[~np.eye(languages, dtype=bool)].min()
        if least > apart:
            best, apart = codes, least
    return best


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray

    def predict(self, texts: list[Optional[str]]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of belief in it."""
        names, scores = [], []
        at = 0
        for counts in _chunks(texts):
            total = counts.sum(axis=1, keepdims=True)
            margins = counts @ self.weights * np.minimum(1, MOST_EVIDENCE / np.maximum(total, 1))
            loss = np.stack([np.logaddexp(0, -margins * code).sum(axis=1) for code in self.codes], axis=1)
            belief = np.exp(loss.min(axis=1, keepdims=True) - loss)
            belief /= belief.sum(axis=1, keepdims=True)
            for row, text in enumerate(texts[at:at + len(counts)]):
                known = text is not None and _letter(text) is not None
                names.append(self.languages[int(belief[row].argmax())] if known else UNDETERMINED)
                scores.append(float(belief[row].max()) if known else 0.0)
            at += len(counts)
        return names, np.array(scores)


def learn_languages(docs: DataFrame, text: str, language: str) -> Optional[LanguageModel]:
    """Learn from every row whose text and language are given; None if there is none.

    Only the counts of FEATURES trigrams for each language reach the driver.
    """
    labelled = docs.select(F.col(text).alias("text"), F.col(language).cast("string").alias("language")).dropna()
    counts = labelled.mapInArrow(_count_by_language, "language string, gram int, n double")
    rows = counts.groupBy("language", "gram").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(rows["language"]))
    if not languages:
        return None
    place = {name: i for i, name in enumerate(languages)}
    table = np.full((len(languages), FEATURES), SMOOTHING)
    table[[place[name] for name in rows["language"]], rows["gram"]] += rows["n"]
    table /= table.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    sides = [np.stack([table[code == side].mean(axis=0) if (code == side).any() else np.full(FEATURES, 1 / FEATURES)
                       for code in codes.T], axis=1) for side in (1, -1)]
    return LanguageModel(languages, codes, np.log(sides[0] / sides[1]).astype(np.float32))


def identify(text: Column, model: Optional[LanguageModel]) -> Column:
    """A struct of ``language``, ``score`` (0 to 1) and ``ambiguous`` for each text."""

    def predict(texts: pa.Array) -> pa.Array:
        names, scores = model.predict(texts.to_pylist()) if model else ([UNDETERMINED] * len(texts), np.zeros(len(texts)))
        return pa.StructArray.from_arrays(
            [pa.array(names, type=pa.string()), pa.array(scores, type=pa.float64()), pa.array(scores < CERTAIN)],
            names=["language", "score", "ambiguous"])

    return once(predict, "struct<language:string,score:double,ambiguous:boolean>")(text)
