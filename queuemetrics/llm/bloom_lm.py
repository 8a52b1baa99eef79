"""Scores texts with a bigram language model whose counts lie in a log-frequency Bloom filter.

A pair of words seen c times is stored as the events (pair, 1) to (pair, 1 + floor(log2 c)).
Probing the events in turn until one is missing gives back the count, rounded down to
a power of two; a false hit may raise it by one step now and then. Probabilities are
smoothed towards the word's own frequency:

    P(word | before) = (pairs + strength * P(word)) / (count(before) + strength)
    P(word) = (count + 1) / (N + V + 1)

with N tokens of V kinds in the training texts. As stored counts are never above the
true ones but for false hits, probabilities do not sum to more than one.

Words are compared by 64-bit hashes. What workers are sent has a fixed bound: exact
counts of the most frequent words (``HOT_WORDS``), and the filter in parts of
``FILTER_BYTES``, one pass over the texts for each part. Counts of all other words
are joined by a shuffle, for the words themselves and for the pairs they stand in, so
scores do not depend on which words were sent.

Null and empty texts hold just the end token. Repeated rows are scored, and learnt, each.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from queuemetrics.llm.common import by_group, groups_for, list_array, mix, once, small_batches, staged, texts_of, total_bytes

HOT_WORDS = 1 << 20
FILTER_BYTES = 256 << 20
STRENGTH = 500.0
BITS_PER_EVENT = 8
PROBES = 4
LEVELS = 48
BATCH_TOKENS = 1_500_000
RUN_TOKENS = 200_000
# Text per range of hashes. Counting a range takes a worker some ten times as much.
GROUP_BYTES = 4 << 20

# No word holds a space, so this hash is the end token's own.
END = np.uint64(xxh3_64_intdigest(b" "))
_ODD = np.uint64(0x9E3779B97F4A7C15)


def tokens_of(text: str) -> np.ndarray:
    """Hashes of the words of a text, A-Z lower-cased, and of its end."""
    words = text.encode("utf-8").lower().split()
    out = np.empty(len(words) + 1, dtype=np.uint64)
    out[:-1] = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    out[-1] = END
    return out


def pair_hashes(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix(before * _ODD + tokens)


def pairs_of(tokens: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it (a text starts after an end)."""
    return pair_hashes(np.r_[END, tokens[:-1]], tokens)


def _runs(texts: list[str]) -> Iterator[list[np.ndarray]]:
    """Tokens of consecutive texts, about RUN_TOKENS at a time."""
    run, size = [], 0
    for text in texts:
        run.append(tokens_of(text))
        size += len(run[-1])
        if size >= RUN_TOKENS:
            yield run
            run, size = [], 0
    if run:
        yield run


# ---------------------------------------------------------------- counting

_PACKED = "pairs boolean, bucket int, hashes binary, counts binary"


def _pack_counts(values: np.ndarray, pairs: bool, buckets: int) -> Iterator[dict]:
    """Counts of hashes as one row for each range of hashes."""
    hashes, counts = np.unique(values, return_counts=True)
    edges = np.searchsorted(hashes >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(buckets))
    for bucket in range(buckets):
        lo, hi = edges[bucket], edges[bucket + 1]
        if hi > lo:
            yield {"pairs": pairs, "bucket": bucket, "hashes": hashes[lo:hi].tobytes(),
                   "counts": counts[lo:hi].astype(np.uint32).tobytes()}


def _bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    edges = np.arange(1, buckets + 1, dtype=np.uint64) * np.uint64(2**32) // np.uint64(buckets)
    return np.searchsorted(edges, hashes >> np.uint64(32), side="right")


def _count_tokens(buckets: int):
    schema = pa.schema([("pairs", pa.bool_()), ("bucket", pa.int32()), ("hashes", pa.binary()), ("counts", pa.binary())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            tokens = np.concatenate(held)
            held.clear()
            yield pa.RecordBatch.from_pylist([*_pack_counts(tokens, False, buckets)], schema=schema)
            # Each text ends with an end token, after which the next one starts.
            yield pa.RecordBatch.from_pylist([*_pack_counts(pairs_of(tokens), True, buckets)], schema=schema)

        for batch in small_batches(batches):
            for text in texts_of(batch.column(0)):
                held.append(tokens_of(text))
                size += len(held[-1])
                if size >= BATCH_TOKENS:
                    yield from flush()
                    size = 0
        if held:
            yield from flush()

    return count


def _summed(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of packed rows, each once, with the sum of its counts."""
    hashes = np.frombuffer(b"".join(table.column("hashes").to_pylist()), dtype=np.uint64)
    counts = np.frombuffer(b"".join(table.column("counts").to_pylist()), dtype=np.uint32)
    order = np.argsort(hashes)
    hashes = hashes[order]
    first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
    return hashes[first], np.add.reduceat(counts[order].astype(np.int64), first)


def _word_rows(table: pa.Table) -> pa.Table:
    hashes, counts = _summed(table)
    return pa.table({"word": hashes.view(np.int64), "n": counts})


# ---------------------------------------------------------------- filter

def _slots(hashes: np.ndarray, level: np.ndarray, start: np.ndarray, bits: np.ndarray) -> Iterator[np.ndarray]:
    """Bit numbers of the events (hash, level), one array for each probe."""
    event = mix(hashes + level.astype(np.uint64) * _ODD)
    step = (event >> np.uint64(32)) | np.uint64(1)
    for probe in range(PROBES):
        yield start + (event + np.uint64(probe) * step) % bits


def _filter_rows(table: pa.Table) -> pa.Table:
    """The part of the filter for one range of hashes."""
    hashes, counts = _summed(table)
    levels = np.minimum(1 + np.floor(np.log2(counts)).astype(np.int64), LEVELS)
    size = int(levels.sum()) * BITS_PER_EVENT // 8 + 8
    held = np.zeros(8 * size, dtype=bool)
    bits = np.uint64(8 * size)
    for level in range(1, int(levels.max()) + 1):
        own = hashes[levels >= level]
        for slot in _slots(own, np.full(len(own), level), np.uint64(0), bits):
            held[slot] = True
    return pa.table({"bucket": table.column("bucket")[:1], "bits": pa.array([np.packbits(held, bitorder="little").tobytes()], type=pa.binary())})


class FilterPart:
    """Consecutive parts of the filter, probed for many pairs at once."""

    def __init__(self, parts: dict[int, bytes], buckets: int):
        self.buckets = buckets
        self.sizes = np.zeros(buckets, dtype=np.uint64)
        for bucket, held in parts.items():
            self.sizes[bucket] = 8 * len(held)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.held = np.frombuffer(b"".join(parts[b] for b in sorted(parts)), dtype=np.uint8)

    def counts(self, pairs: np.ndarray) -> np.ndarray:
        """Stored counts, rounded down to powers of two; 0 where absent or in another part."""
        bucket = _bucket_of(pairs, self.buckets)
        found = np.zeros(len(pairs), dtype=np.int64)
        left = np.flatnonzero(self.sizes[bucket])
        for level in range(1, LEVELS + 1):
            if not len(left):
                break
            own = bucket[left]
            hit = np.ones(len(left), dtype=bool)
            for slot in _slots(pairs[left], np.full(len(left), level), self.starts[own], self.sizes[own]):
                hit &= (self.held[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
            left = left[hit]
            found[left] = level
        return np.where(found > 0, np.left_shift(1, np.maximum(found - 1, 0)), 0)


# ---------------------------------------------------------------- scoring

class WordCounts:
    """Exact counts of some words by hash."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        order = np.argsort(words)
        self.words, self.n = words[order], np.r_[counts[order], 0]

    def counts(self, tokens: np.ndarray) -> np.ndarray:
        """Counts of tokens, 0 for words that are not among these."""
        if not len(self.words):
            return np.zeros(len(tokens), dtype=np.int64)
        at = np.minimum(np.searchsorted(self.words, tokens), len(self.words) - 1)
        return np.where(self.words[at] == tokens, self.n[at], 0)


def _gain(seen: np.ndarray, before: np.ndarray, word: np.ndarray, total: int, kinds: int) -> np.ndarray:
    """What pairs seen in training add to log10 P(word), given the counts of both words."""
    # A pair is no more frequent than either of its words.
    seen = np.minimum(seen, np.minimum(before, word))
    return np.log10(1 + seen / (STRENGTH * (word + 1) / (total + kinds + 1)))


_PAIR = ("before", "word", "n_before", "n_word", "seen")
_PAIRS = f"array<struct<{','.join(f'{x}:bigint' for x in _PAIR)}>>"


def _score_part(text: Column, shared, total: int, kinds: int) -> Column:
    """What frequent words and the pairs in one part of the filter give each text.

    ``words`` and ``times`` list the words of the text that are not among the frequent ones,
    ``pairs`` the stored pairs with such a word, whose count is 0 there.
    """
    pair = pa.struct([(x, pa.int64()) for x in _PAIR])
    kind = pa.struct([("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("backed", pa.float64()),
                      ("gain", pa.float64()), ("words", pa.list_(pa.int64())), ("times", pa.list_(pa.int64())), ("pairs", pa.list_(pair))])

    def score_run(run: list[np.ndarray], hot: WordCounts, part: FilterPart):
        tokens = np.concatenate(run)
        lengths = np.array([len(t) for t in run])
        first = np.cumsum(lengths) - lengths
        before = np.empty_like(tokens)
        before[1:], before[first] = tokens[:-1], END
        counts = hot.counts(tokens)
        counts_before = np.empty_like(counts)
        counts_before[1:], counts_before[first] = counts[:-1], hot.counts(END.reshape(1))[0]
        known = counts > 0
        seen = part.counts(pair_hashes(before, tokens))
        gain = _gain(seen, counts_before, counts, total, kinds)
        each = (known, known * np.log10((counts + 1) / (total + kinds + 1)), np.log10(STRENGTH / (counts_before + STRENGTH)), gain)
        sums = np.stack([lengths, *(np.add.reduceat(x, first, dtype=np.float64) for x in each)])
        text_of = np.repeat(np.arange(len(run)), lengths)
        left = np.flatnonzero((seen > 0) & ~(known & (counts_before > 0)))
        pairs = np.stack([x[left].astype(np.int64) for x in (before, tokens, counts_before, counts, seen)])
        n_pairs = np.bincount(text_of[left], minlength=len(run))
        rare = np.flatnonzero(~known)
        text_of = text_of[rare]
        order = np.lexsort((tokens[rare], text_of))
        words, text_of = tokens[rare][order].view(np.int64), text_of[order]
        new = np.flatnonzero(np.r_[True, (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1])][:len(words)])
        times = np.diff(np.r_[new, len(words)])
        return sums, words[new], times, np.bincount(text_of[new], minlength=len(run)), pairs, n_pairs

    def score(texts: pa.Array) -> pa.Array:
        hot, part = shared.value
        out = [score_run(run, hot, part) for run in _runs(texts_of(texts))]
        sums = np.concatenate([x[0] for x in out] or [np.empty((5, 0))], axis=1)
        words, times, lengths, n_pairs = (np.concatenate([x[i] for x in out] or [np.empty(0, np.int64)]) for i in (1, 2, 3, 5))
        pairs = np.concatenate([x[4] for x in out] or [np.empty((len(_PAIR), 0), np.int64)], axis=1)
        pairs = pa.StructArray.from_arrays([pa.array(x) for x in pairs], fields=list(pair))
        return pa.StructArray.from_arrays([
            pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), *(pa.array(sums[i]) for i in (2, 3, 4)),
            *(list_array(x, lengths, pa.int64()) for x in (words, times)),
            pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_pairs)], type=pa.int32()), pairs)], fields=list(kind))

    return once(score, "struct<n_tokens:bigint,n_known:bigint,base:double,backed:double,gain:double,"
                       f"words:array<bigint>,times:array<bigint>,pairs:{_PAIRS}>")(text)


def _gain_of_rest(counts: Column, pairs: Column, total: int, kinds: int) -> Column:
    """What the listed pairs give each text, once the counts of its rarer words are known."""
    def gain(counts: pa.Array, pairs: pa.Array) -> pa.Array:
        # A word has the same count in all texts, so one table serves them all.
        word, n = (x.to_numpy(zero_copy_only=False) for x in counts.flatten().flatten())
        rest = WordCounts(word.view(np.uint64), n)
        before, word, n_before, n_word, seen = (x.to_numpy(zero_copy_only=False) for x in pairs.flatten().flatten())
        n_before, n_word = n_before + rest.counts(before.view(np.uint64)), n_word + rest.counts(word.view(np.uint64))
        text_of = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy(zero_copy_only=False))
        return pa.array(np.bincount(text_of, weights=_gain(seen, n_before, n_word, total, kinds), minlength=len(pairs)), type=pa.float64())

    return once(gain, "double")(counts, pairs)


def _hot_words(words: DataFrame) -> tuple[WordCounts, Column]:
    """The most frequent words, HOT_WORDS at most, and the condition that picks them."""
    level = F.floor(F.log2("n") * 16)
    least, room = None, HOT_WORDS
    for at, size in sorted(words.groupBy(level.alias("level")).count().collect(), reverse=True):
        if size > room:
            break
        least, room = at, room - size
    is_hot = F.lit(False) if least is None else level >= least
    top = words.where(is_hot).toArrow()
    return WordCounts(top.column("word").to_numpy().view(np.uint64), top.column("n").to_numpy()), is_hot


def _filter_runs(filters: DataFrame) -> list[list[int]]:
    """Runs of buckets that hold FILTER_BYTES at most; at least one run, if only an empty one."""
    runs, held = [[]], 0
    for bucket, size in sorted(filters.select("bucket", F.length("bits")).collect()):
        if runs[-1] and held + size > FILTER_BYTES:
            runs.append([])
            held = 0
        runs[-1].append(bucket)
        held += size
    return runs


def _filter_part(filters: DataFrame, run: list[int], buckets: int) -> FilterPart:
    if not run:
        return FilterPart({}, buckets)
    part = filters.where(F.col("bucket").between(run[0], run[-1])).toArrow()
    return FilterPart(dict(zip(part.column("bucket").to_pylist(), part.column("bits").to_pylist())), buckets)


def score_texts(docs: DataFrame, text: str, learn: Column, keep: list[str]) -> DataFrame:
    """Token counts and log10 probabilities of the ``text`` column of every row.

    The model learns from the rows where ``learn`` is true. Returns the columns
    ``keep`` and ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (word frequencies alone) and ``score`` (the bigram model).
    """
    spark = docs.sparkSession
    buckets = groups_for(total_bytes(docs, text), GROUP_BYTES)
    packed = staged(docs.where(learn).select(text).mapInArrow(_count_tokens(buckets), _PACKED), "token-counts")
    words = staged(packed.where("not pairs").groupBy("bucket").applyInArrow(by_group(_word_rows), "word long, n long"), "words")
    filters = staged(packed.where("pairs").groupBy("bucket").applyInArrow(by_group(_filter_rows), "bucket int, bits binary"), "filter")
    total, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    hot, is_hot = _hot_words(words)

    rows = docs.select(
        F.struct(*keep).alias("kept"), F.col(text).alias("text"), F.lit(0.0).alias("gain"),
        F.array().cast(_PAIRS).alias("pairs"), F.monotonically_increasing_id().alias("row"))
    runs = _filter_runs(filters)
    for number, run in enumerate(runs, 1):
        shared = spark.sparkContext.broadcast((hot, _filter_part(filters, run, buckets)))
        scored = rows.withColumn("s", _score_part(F.col("text"), shared, total, kinds))
        scored = scored.withColumns({"gain": F.col("gain") + F.col("s.gain"), "pairs": F.concat("pairs", "s.pairs"),
                                     "s": F.col("s").dropFields("gain", "pairs")})
        # The texts go along until the last part has been applied.
        rows = staged(scored.drop("text" if number == len(runs) else "s"), "scored")
        shared.unpersist()

    # Words that were not sent out are looked up by a join, once for each text and word.
    # A text's words are also all those that stand before another, as it starts after an end.
    n, times = F.coalesce("n", F.lit(0)), F.col("times")
    chance = F.log10((n + 1) / F.lit(float(total + kinds + 1)))
    rest = rows.select("row", F.explode(F.arrays_zip("s.words", "s.times")).alias("w")).select("row", "w.words", "w.times")
    rest = rest.join(words.where(~is_hot), rest["words"] == words["word"], "left").groupBy("row").agg(
        F.sum(chance * times).alias("rest"), F.sum(F.when(n > 0, times)).alias("rest_known"),
        F.sum(F.log10(STRENGTH / (n + STRENGTH)) * times).alias("rest_backed"),
        F.collect_list(F.when(n > 0, F.struct("word", "n"))).alias("counts"))
    joined = rows.join(rest, "row", "left").withColumn(
        "counts", F.coalesce("counts", F.array().cast("array<struct<word:bigint,n:bigint>>")))
    joined = joined.withColumn("rest_gain", _gain_of_rest(F.col("counts"), F.col("pairs"), total, kinds))
    base = F.col("s.base") + F.coalesce("rest", F.lit(0.0))
    return joined.select(
        "kept.*", "s.n_tokens", (F.col("s.n_known") + F.coalesce("rest_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"),
        (base + F.col("s.backed") + F.coalesce("rest_backed", F.lit(0.0)) + F.col("gain") + F.col("rest_gain")).alias("score"))
