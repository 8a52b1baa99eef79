"""Removes passages that occur more than once in a corpus, exactly and byte by byte.

A byte goes if it lies in any string of ``length`` bytes that also starts somewhere else,
in the same text or another. Not every suffix has to be sorted for that. Of the strings
half as long inside each window, the one with the lowest hash is an anchor, so two equal
windows have an anchor at the same place. Anchors whose string occurs once are done with.
If an anchor's whole surroundings (all windows around it) occur again, all of them go.

The suffixes at the remaining anchors are sorted by a distributed merge sort that knows
common prefixes. Tasks sort their own suffixes and send each range of the order as a
front-coded run: only what differs from the suffix before. A loser tree merges the runs;
it compares two suffixes only beyond the prefix they are known to share. From the lengths
of common prefixes and the bytes before each anchor follows which windows repeat.

Texts are UTF-8; null and empty texts stay as they are. Repeated rows are copies of each
other, so all of their windows repeat. A cut may leave half a character: the bytes kept
are exact, and text made of them drops such halves.

How many bytes a passage has says little about how many words it has. To find passages by
words as well, a text is searched in another form: each word as a hash of eight bytes, then
as they are the stretches whose words are so long that counting words would miss a passage.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuemetrics.llm.common import by_group, groups_for, mix, once, small_batches, staged

LENGTH = 400
RANGE_SUFFIXES = 20_000
SPLIT_SAMPLE = 5_000
# Suffixes a task holds before it sends them as runs; each takes up to one and a half times the length.
RUN_SUFFIXES = 20_000
CHUNK = 1 << 18
WORD_BYTES = 8
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BASE = np.uint64(0xD6E8FEB86659FD93)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers: dict[np.uint64, np.ndarray] = {}


def _powers_of(base: np.uint64, count: int) -> np.ndarray:
    """base ** 0, 1, 2, ... modulo 2 ** 64."""
    if len(_powers.get(base, ())) < count:
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:count]


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = pick(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return pick(values[:len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, text_of: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int):
    """Anchors in texts laid end to end: positions, hashes of their strings and surroundings.

    ``text_of`` numbers the text of each byte, ``starts`` and ``ends`` bound the texts.
    """
    size = length - length // 2
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers_of(_BASE, len(data)), out=sums[1:])
    back = _powers_of(_INVERSE, len(data) + 1)
    grams = mix((sums[size:] - sums[:-size]) * back[:len(data) - size + 1])
    inside = text_of[:len(grams)] == text_of[size - 1:]
    grams[~inside] = np.iinfo(np.uint64).max
    width = length - size + 1
    padded = np.pad(grams, width - 1, constant_values=np.iinfo(np.uint64).max)
    lowest = _slide(_slide(padded, width, np.minimum), width, np.maximum)
    at = np.flatnonzero((lowest == grams) & inside)
    own = text_of[at]
    low, high = np.maximum(at - (length - size), starts[own]), np.minimum(at + length, ends[own])
    around = mix((sums[high] - sums[low]) * back[low] + (at - low).astype(np.uint64) * _ODD + (high - at).astype(np.uint64))
    return at, grams[at], around


def _pieces(texts: list[bytes], length: int) -> Iterator[list[tuple[int, int, int, int, bytes]]]:
    """Texts of at least ``length`` bytes, about CHUNK bytes at a time.

    A piece is (number of the text, where it starts, own part from, to, bytes). Long texts
    are cut into pieces that reach beyond their own part, so that every anchor is found
    in one piece with all windows around it.
    """
    held, size = [], 0
    for number, text in enumerate(texts):
        offsets = range(0, max(1, len(text) - 2 * length), CHUNK) if len(text) >= length else ()
        for offset in offsets:
            start = max(0, offset - 2 * length)
            end = offset + CHUNK if offset != offsets[-1] else len(text)
            held.append((number, start, offset, end, text[start:end + 2 * length]))
            size += len(held[-1][4])
            if size >= CHUNK:
                yield held
                held, size = [], 0
    if held:
        yield held


def _find_anchors(length: int, words: bool):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            keys = batch.column(0).to_numpy()
            texts = _word_forms(batch.column(1), length) if words else batch.column(1)
            for held in _pieces([t or b"" for t in texts.to_pylist()], length):
                number, start, own_from, own_to = (np.array(x) for x in list(zip(*held))[:4])
                sizes = np.array([len(piece[4]) for piece in held])
                ends = np.cumsum(sizes)
                starts = ends - sizes
                text_of = np.repeat(np.arange(len(held)), sizes)
                data = np.frombuffer(b"".join(piece[4] for piece in held), dtype=np.uint8)
                at, gram, around = anchors(data, text_of, starts, ends, length)
                piece = text_of[at]
                at = at - starts[piece] + start[piece]
                own = (at >= own_from[piece]) & (at < own_to[piece])
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys[number[piece[own]]]), pa.array(at[own]), pa.array(gram[own].view(np.int64)),
                    pa.array(around[own].view(np.int64))], names=["text_key", "at", "gram", "around"])

    return find


# ---------------------------------------------------------------- merge sort

def common_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two strings that share ``known`` bytes."""
    end = min(len(a), len(b))
    while known + 32 <= end and a[known:known + 32] == b[known:known + 32]:
        known += 32
    while known < end and a[known] == b[known]:
        known += 1
    return known


def front_code(suffixes: list[bytes]) -> tuple[list[int], list[bytes]]:
    """Sorted strings as the length shared with the one before, and the rest."""
    shared = [0] + [common_prefix(a, b, 0) for a, b in zip(suffixes, suffixes[1:])]
    return shared, [s[n:] for s, n in zip(suffixes, shared)]


def merge_runs(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """Merge front-coded runs with a loser tree.

    Yields (run, place in it, string, length shared with the string yielded before).
    Every string waiting in the tree knows how much it shares with the last winner it
    lost to. Of two strings the one that shares more comes first; only if they share
    equally much are they compared, from there on.
    """
    places = [0] * len(runs)
    strings = [b""] * len(runs)

    def following(run: int) -> tuple[int, int]:
        """The next string of a run as (shared with the last one, run); (-1, run) at its end."""
        shared, rests = runs[run]
        at = places[run]
        if at == len(rests):
            return -1, run
        strings[run] = strings[run][:shared[at]] + rests[at]
        places[run] = at + 1
        return shared[at], run

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """Winner and loser, the loser with what it shares with the winner."""
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        if a[0] < 0:
            return a, b
        one, other = strings[a[1]], strings[b[1]]
        shared = common_prefix(one, other, a[0])
        if one[shared:shared + 1] <= other[shared:shared + 1]:
            return a, (shared, b[1])
        return b, (shared, a[1])

    leaves = 1
    while leaves < len(runs):
        leaves *= 2
    losers: list[tuple[int, int]] = [(-1, 0)] * leaves
    level = [following(run) if run < len(runs) else (-1, run) for run in range(leaves)]
    while len(level) > 1:
        half = len(level) // 2
        played = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        for i, (_, loser) in enumerate(played):
            losers[half + i] = loser
        level = [winner for winner, _ in played]
    best = level[0]
    while best[0] >= 0:
        shared, run = best
        yield run, places[run] - 1, strings[run], shared
        best = following(run)
        node = (leaves + run) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def repeated_windows(shared: np.ndarray, sizes: np.ndarray, before: np.ndarray, given: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows around sorted suffixes occur around another one as well.

    ``shared`` is the prefix each suffix has in common with the one before it. ``before``
    holds the bytes in front of it, nearest first, of which ``given`` are in the text.
    Returns the least and the most bytes that a repeated window takes from before the
    anchor; the least is above the most where no window repeats.
    """
    least = np.full(len(shared), length, dtype=np.int64)
    most = np.full(len(shared), -1, dtype=np.int64)
    left = np.zeros(len(shared), dtype=np.uint64)
    for taken in range(length // 2 + 1):
        if taken:
            left = mix(left * _ODD + before[:, taken - 1])
        same = np.cumsum(shared < length - taken)
        crowd = np.bincount(same)[same] > 1
        rows = np.flatnonzero((given >= taken) & crowd & (sizes >= length - taken))
        if not len(rows):
            continue
        order = rows[np.lexsort((left[rows], same[rows]))]
        equal = (left[order[1:]] == left[order[:-1]]) & (same[order[1:]] == same[order[:-1]])
        again = order[np.r_[False, equal] | np.r_[equal, False]]
        least[again] = np.minimum(least[again], taken)
        most[again] = taken
    return least, most


_RUN_PARTS = ("gram", "around", "shared", "sizes", "rests", "before", "given")


def _cut_runs(splits: list[bytes], length: int, words: bool):
    """Sorted, front-coded runs of the suffixes at the anchors of texts, RUN_SUFFIXES at a time."""
    reach = length // 2
    size = length - reach

    def runs(held: list[tuple[bytes, int, int, bytes]]) -> pa.RecordBatch:
        held.sort()
        ranges = [bisect_right(splits, row[0][:size]) for row in held]
        edges = np.flatnonzero(np.diff([-1, *ranges, -1]))
        out = []
        for start, end in zip(edges, edges[1:]):
            suffixes, gram, around, before = zip(*held[start:end])
            shared, rests = front_code(suffixes)
            out.append({
                "range": ranges[start], "around": np.array(around, dtype=np.int64).tobytes(),
                "gram": np.array(gram, dtype=np.int64).tobytes(),
                "shared": np.array(shared, dtype=np.int32).tobytes(), "sizes": np.array([len(r) for r in rests], dtype=np.int32).tobytes(),
                "rests": b"".join(rests), "before": b"".join(b.ljust(reach, b"\0") for b in before),
                "given": np.array([len(b) for b in before], dtype=np.int32).tobytes()})
        return pa.RecordBatch.from_pylist(out, schema=pa.schema(
            [("range", pa.int32()), *((name, pa.binary()) for name in _RUN_PARTS)]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in small_batches(batches):
            texts = _word_forms(batch.column(0), length) if words else batch.column(0)
            for text, places in zip(texts, batch.column(1)):
                text = text.as_py()
                for at, gram, around in zip(*(x.to_numpy().tolist() for x in places.values.flatten())):
                    held.append((text[at:at + length], gram, around, text[max(0, at - reach):at][::-1]))
                    if len(held) == RUN_SUFFIXES:
                        yield runs(held)
                        held = []
        if held:
            yield runs(held)

    return cut


def _merge_range(length: int):
    def merge(table: pa.Table) -> pa.Table:
        runs = []
        columns = {name: table.column(name).to_pylist() for name in _RUN_PARTS}
        read = lambda name, kind: [np.frombuffer(held, dtype=kind) for held in columns[name]]
        for shared, sizes, rests in zip(read("shared", np.int32), read("sizes", np.int32), columns["rests"]):
            ends = np.cumsum(sizes).tolist()
            runs.append((shared.tolist(), [rests[a:b] for a, b in zip([0, *ends], ends)]))
        first = np.cumsum([0, *(len(shared) for shared, _ in runs)])
        place, shared, sizes = np.array(
            [(first[run] + at, shared, len(suffix)) for run, at, suffix, shared in merge_runs(runs)]).T
        gram, around, given = (np.concatenate(read(*x))[place] for x in (("gram", np.int64), ("around", np.int64), ("given", np.int32)))
        before = np.concatenate(read("before", np.uint8)).reshape(len(place), -1)[place]
        least, most = repeated_windows(shared, sizes, before, given, length)
        found = most >= 0
        return pa.table({"gram": gram[found], "around": around[found], "least": least[found], "most": most[found]})

    return merge


# ---------------------------------------------------------------- words

def _words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of a text start and end."""
    inside = np.concatenate(([False], ~_BLANK[np.frombuffer(text, dtype=np.uint8)], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _sparse_stretches(starts: np.ndarray, ends: np.ndarray, size: int, length: int) -> list[tuple[int, int]]:
    """All strings of ``length`` bytes with fewer than ``length // WORD_BYTES`` whole words, those that meet made one."""
    words = length // WORD_BYTES
    # A string that starts after one word and not after the next has the next as its first whole word.
    low = np.concatenate(([0], starts + 1))
    enough = np.full(len(low), size + length + 1)
    enough[:max(0, len(ends) - words + 1)] = ends[words - 1:]
    high = np.minimum(np.minimum(np.append(starts, size), enough - length - 1), size - length)
    low, high = low[low <= high], high[low <= high] + length
    apart = np.flatnonzero(low[1:] > high[:-1]) + 1
    return list(zip(low[np.r_[0, apart]].tolist(), high[np.r_[apart - 1, -1]].tolist())) if len(low) else []


def word_form(text: bytes, length: int) -> bytes:
    """The hashes of a text's words, then its stretches of few words, each after a mark of this text alone."""
    starts, ends = _words(text)
    codes = []
    cuts = np.searchsorted(starts, np.arange(0, len(text) + CHUNK, CHUNK))
    for a, b in zip(cuts, cuts[1:]):
        if a < b:
            first, last = starts[a], ends[b - 1]
            data = np.frombuffer(text, dtype=np.uint8, count=last - first, offset=first).astype(np.uint64) + np.uint64(1)
            sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(data * _powers_of(_BASE, len(data)))))
            start, end = starts[a:b] - first, ends[a:b] - first
            codes.append(mix((sums[end] - sums[start]) * _powers_of(_INVERSE, len(sums))[start]).tobytes())
    for start, end in _sparse_stretches(starts, ends, len(text), length):
        codes += [hashlib.blake2b(text, digest_size=WORD_BYTES, salt=start.to_bytes(8, "little")).digest(), text[start:end]]
    return b"".join(codes)


def from_word_form(text: bytes, spans: list[dict], length: int) -> list[dict]:
    """Spans of a text's word form as spans of the text; words go with the white space after them."""
    starts, ends = _words(text)
    after = [*starts.tolist(), len(text)]
    stretches = _sparse_stretches(starts, ends, len(text), length)
    out = []
    for span in spans:
        first, last = -(-span["start"] // WORD_BYTES), min(span["end"] // WORD_BYTES, len(starts))
        if last - first >= length // WORD_BYTES:
            out.append({"start": after[first], "end": after[last]})
        at = WORD_BYTES * len(starts)
        for start, end in stretches:
            at += WORD_BYTES
            low, high = max(span["start"], at), min(span["end"], at + end - start)
            if high - low >= length:
                out.append({"start": start + low - at, "end": start + high - at})
            at += end - start
    return out


def _word_forms(texts: pa.Array, length: int) -> pa.Array:
    return pa.array([word_form(text, length) for text in texts.to_pylist()], type=pa.binary())


# ---------------------------------------------------------------- operator

def text_key(text: Column) -> Column:
    return F.xxhash64(text, F.octet_length(text))


def repeated_spans(docs: DataFrame, text: str, length: int = LENGTH) -> DataFrame:
    """Texts with repeated passages: ``text_key``, ``data`` (their bytes) and ``spans``.

    Spans are sorted structs of ``start`` and ``end`` in bytes that neither touch nor overlap.
    """
    united = once(_unite, "array<struct<start:bigint,end:bigint>>")
    return _found_spans(docs, text, length).select("text_key", "data", united("data", "spans").alias("spans"))


def _found_spans(docs: DataFrame, text: str, length: int, words: bool = False) -> DataFrame:
    """The same with spans in any order that may overlap and go beyond the end of the text.

    With ``words`` they are spans of the word form of the text.
    """
    reach = length // 2
    # A word and the blank after it take two bytes at least.
    shortest = 2 * (length // WORD_BYTES) - 1 if words else length
    texts = docs.select(F.col(text).alias("text")).where(F.octet_length("text") >= shortest).select(
        text_key(F.col("text")).alias("text_key"), F.col("text").cast("binary").alias("data"))
    found = staged(texts.mapInArrow(_find_anchors(length, words), "text_key long, at long, gram long, around long"), "anchors")

    copies = found.groupBy("gram", "around").agg(F.count("*").alias("n"), F.min(F.struct("text_key", "at")).alias("one"))
    several = copies.groupBy("gram").agg(F.sum("n").alias("all"), F.count("*").alias("kinds")).where("all > 1")
    known = staged(copies.join(several.select("gram", "kinds"), "gram"), "repeated-anchors")
    places = found.join(known.select("gram", "around", "n"), ["gram", "around"])
    data = staged(texts.join(places.select("text_key").distinct(), "text_key").dropDuplicates(["text_key"]), "texts")

    unsure = known.where("kinds > 1").select("one.*", "gram", "around")
    asked = unsure.groupBy("text_key").agg(F.collect_list(F.struct("at", "gram", "around")).alias("places"))
    cut = data.join(asked, "text_key").select("data", "places")
    searched = once(lambda data: _word_forms(data, length), "binary")("data") if words else F.col("data")
    sample = cut.orderBy(F.xxhash64("data")).limit(SPLIT_SAMPLE).select(searched.alias("data"), "places").select(
        F.explode(F.slice("places", 1, 20)).alias("p"), "data").select(F.expr(f"substring(data, cast(p.at + 1 as int), {length - reach})")).collect()
    ranges = groups_for(unsure.count(), RANGE_SUFFIXES)
    ordered = sorted(bytes(row[0]) for row in sample)
    splits = sorted({ordered[len(ordered) * i // ranges] for i in range(1, ranges)}) if ordered else []
    windows = cut.mapInArrow(_cut_runs(splits, length, words), "range int, " + ", ".join(f"{name} binary" for name in _RUN_PARTS)).groupBy("range").applyInArrow(
        by_group(_merge_range(length)), "gram long, around long, least long, most long")

    # Surroundings that occur twice go whole, others as far as their windows repeat.
    whole = places.where("n > 1").select("text_key", F.greatest(F.col("at") - reach, F.lit(0)).alias("start"), (F.col("at") + length).alias("end"))
    some = places.where("n = 1").join(staged(windows, "windows"), ["gram", "around"]).select(
        "text_key", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + length).alias("end"))
    spans = whole.union(some).groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return data.join(spans, "text_key").select("text_key", "data", "spans")


def _unite(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """Sorted spans, those that touch or overlap made one, none beyond the end of the text."""
    out = []
    for own, size in zip(lists.to_pylist(), pc.binary_length(texts).to_pylist()):
        done: list[dict] = []
        for start, end in sorted((s["start"], min(s["end"], size)) for s in own):
            if done and start <= done[-1]["end"]:
                done[-1]["end"] = max(done[-1]["end"], end)
            else:
                done.append({"start": start, "end": end})
        out.append(done)
    return pa.array(out, type=pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))


def _cut(texts: pa.Array, lists: pa.Array) -> pa.Array:
    out = []
    for text, own in zip(texts.to_pylist(), lists.to_pylist()):
        edges = [0, *(e for s in own for e in (s["start"], s["end"])), len(text)]
        out.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
    return pa.array(out, type=pa.binary())


def _readable_rest(texts: pa.Array, lists: pa.Array) -> pa.Array:
    """What is left of texts without any of the spans found, without halves of characters."""
    return pa.array([d.decode("utf-8", "ignore") for d in _cut(texts, _unite(texts, lists)).to_pylist()], type=pa.string())


def _rest_by_words(length: int):
    """The same for spans of the word forms of the texts."""
    def rest(texts: pa.Array, lists: pa.Array) -> pa.Array:
        spans = [from_word_form(text, own, length) for text, own in zip(texts.to_pylist(), lists.to_pylist())]
        return _readable_rest(texts, pa.array(spans, type=lists.type))

    return rest


def without_spans(data: Column, spans: Column) -> Column:
    """The bytes outside of sorted spans."""
    return once(_cut, "binary")(data, spans)


def remove_repeats(docs: DataFrame, text: str, length: int = LENGTH, words: bool = False) -> DataFrame:
    """``docs`` with repeated passages taken out of the ``text`` column.

    With ``words``, passages of ``length // WORD_BYTES`` words go too, however short the words are.
    """
    # One function for all steps: each one by itself would take another worker process for every task.
    rest = once(_rest_by_words(length) if words else _readable_rest, "string")("data", "spans")
    kept = _found_spans(docs, text, length, words).select(F.col("text_key").alias("__key"), rest.alias("__kept"))
    joined = docs.withColumn("__key", text_key(F.col(text))).join(kept, "__key", "left")
    return joined.withColumn(text, F.coalesce("__kept", F.col(text))).select(*docs.columns)
