"""Stretches of a text that repeat with a fixed period, such as generated loops.

Words are read in order. Where a word, with the words before it, has occurred earlier, the
distance back (the lag) names a diagonal, and the number of words matched along it grows by
one. A diagonal that ends after enough words is a run and is emitted at once.

The diagonals are sparse. A run of at least ``shortest`` words and ``times`` periods matches
its own past over at least ``shortest - shortest / times`` words, so a shorter match opens no
diagonal. For a period of up to k words, the nearest earlier place with the same last k words
lies exactly one period back; contexts of 16, 32, 64... words therefore find every run, with
one active diagonal each, and the work grows with n log n even if a text is one repeated word.

Words are the stretches between spaces and the control characters tab to carriage return. A
null or empty text has no words and no runs, and what is left of it is the empty text.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from queuemetrics.llm.common import mix, once, texts_of

SHORTEST = 24
TIMES = 3
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def _earlier_places(contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places whose context has occurred before, in order, and how far back it last did."""
    order = np.argsort(contexts, kind="stable")
    again = np.flatnonzero(contexts[order[1:]] == contexts[order[:-1]])
    places, lags = order[again + 1], order[again + 1] - order[again]
    in_order = np.argsort(places)
    return places[in_order], lags[in_order]


def find_runs(words: list, shortest: int = SHORTEST, times: int = TIMES) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every maximal run, by start and then period.

    A run has ``shortest`` words and ``times`` (at least 3) periods or more; its period is the
    smallest that it has. Words are compared by 64-bit fingerprints.
    """
    runs: list[tuple[int, int, int]] = []
    if len(words) < shortest:
        return runs
    contexts = mix(np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64))
    size, opening = 1, shortest - -(-shortest // times)
    while True:
        if 2 * size > opening:
            places, lags = _earlier_places(contexts)
            if not len(places):
                return sorted(runs)
            # Periods up to half the context were found with the last, shorter context.
            least = size // 2 if size > opening else 0
            last, lag, matched = -1, 0, 0
            for place, back in zip([*places.tolist(), -1], [*lags.tolist(), 0]):
                if back == lag and place == last + 1:
                    matched += 1
                else:
                    if least < lag <= size and matched + lag >= max(shortest, times * lag):
                        end = last + size
                        runs.append((end - matched - lag, matched + lag, lag))
                    lag, matched = back, size
                last = place
        if len(contexts) <= size:
            return sorted(runs)
        contexts = mix(contexts[size:] * np.uint64(0x9E3779B97F4A7C15) + contexts[:-size])
        size *= 2


def without_repeats(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words outside all runs and those of each run's first period."""
    keep = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return list(compress(words, keep.tolist()))


def periodic_runs(text: Column, shortest: int = SHORTEST, times: int = TIMES) -> Column:
    """A struct of ``runs`` (start, length and period in words) and ``collapsed``.

    ``collapsed`` is the text with one period left of each run and one space between words.
    """

    def search(texts: pa.Array) -> pa.Array:
        found, counts, left = [], [], []
        for text in texts_of(texts):
            words = text.encode().split()
            runs = find_runs(words, shortest, times)
            found += runs
            counts.append(len(runs))
            left.append(b" ".join(without_repeats(words, runs) if runs else words).decode())
        parts = np.array(found, dtype=np.int64).reshape(-1, 3)
        rows = pa.StructArray.from_arrays([pa.array(parts[:, i]) for i in range(3)], names=["start", "length", "period"])
        offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, rows), pa.array(left, type=pa.string())],
                                          names=["runs", "collapsed"])

    return once(search, f"struct<runs:array<{RUN}>,collapsed:string>")(text)
