"""Packs tokenised documents into as few fixed-length training sequences as possible.

Documents longer than a sequence are cut; everything else stays whole. Packing is
swap-based local search. Pieces are dealt at random into groups of bounded size.
Each group starts from a best-fit placement, then exchanges pieces between its
underfull bins (one for one, two for one, or a plain move), taking only exchanges
that raise the sum of squared fills. That concentrates free space in few bins until
some are empty. Each group then hands on its emptiest bins, an eighth of its pieces at
most, and keeps the rest as they are. Handed-on pieces are dealt into new groups of the
same size and searched again, until one group holds them all: no task ever sees more.

Null and empty texts are one end token long. Repeated rows are packed once each.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, insort
from codecs import charmap_decode
from struct import pack as pack_id

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from queuemetrics.llm.common import RecentTable, by_group, groups_for, once, staged, texts_of, worker_table

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces a group packs at once, and the share it may hand on to the next pass.
GROUP_PIECES = 20_000
HANDED_ON = 1 / 8
MAX_WORDS = 200_000

# Byte-level vocabularies write bytes as characters: those without a visible one as U+0100 and on.
_UNSEEN = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}
_SEEN = "".join(chr(_UNSEEN.get(byte, byte)) for byte in range(256))


class WordIds(RecentTable):
    """Packed little-endian 32-bit ids of each white-space separated word."""

    def __init__(self, tokenizer_json: bytes):
        super().__init__(self._encode, MAX_WORDS)
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenize = self.tokenizer.model.tokenize
        self.packed = [pack_id("<I", n) for n in range(1 + max(self.tokenizer.get_vocab().values()))]

    def _encode(self, word: str) -> bytes:
        # A word of Latin letters, perhaps before a full stop or comma, is one piece for
        # the model and needs none of the tokenizer's own preparation.
        if word.isalpha():
            lower = word.lower()
            if word.isascii():
                return self[lower] if lower != word else b"".join([self.packed[token.id] for token in self.tokenize(word)])
            if max(word) < "\u0100":
                if lower != word:
                    return self[lower]
                seen = charmap_decode(word.encode("utf-8"), "strict", _SEEN)[0]
                return b"".join([self.packed[token.id] for token in self.tokenize(seen)])
        elif word[-1] in ".," and word[:-1].isalpha() and max(word) < "\u0100":
            return self[word[:-1]] + self[word[-1]]
        return b"".join([self.packed[n] for n in self.tokenizer.encode(word, add_special_tokens=False).ids])


def _words(text: str) -> list[str]:
    """What white space separates; the tokenizer drops it, and none of its tokens spans it.

    Four control characters are white space to ``str.split`` but not to the tokenizer.
    """
    if any(c in text for c in "\x1c\x1d\x1e\x1f"):
        return re.findall(r"[^ \t\n\r]+", text)
    return text.split()


def _word_ids(tokenizer_json: bytes) -> WordIds:
    return worker_table(("words", hashlib.sha256(tokenizer_json).digest()), lambda: WordIds(tokenizer_json))


def token_pieces(text: Column, tokenizer_json: bytes, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> Column:
    """Pieces of at most ``capacity`` tokens of each text and its end token.

    An array of structs: ``piece`` (from 0), ``start`` (tokens before it), ``length``
    and ``ids`` (packed little-endian unsigned 32-bit token ids).
    """
    kind = pa.list_(pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]))
    end = np.array([end_id], dtype="<u4").tobytes()

    def cut(texts: pa.Array) -> pa.Array:
        ids_of = _word_ids(tokenizer_json).__getitem__
        rows = []
        for text in texts_of(texts):
            ids = b"".join(map(ids_of, _words(text))) + end
            rows.append([
                {"piece": n, "start": n * capacity, "length": len(part) // 4, "ids": part}
                for n, part in enumerate(ids[i:i + 4 * capacity] for i in range(0, len(ids), 4 * capacity))
            ])
        return pa.array(rows, type=kind)

    return once(cut, "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>")(text)


class Bins:
    """Bins of piece sizes that local search rearranges to empty as many as it can."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self.sizes = sizes.tolist()
        self.capacity = capacity
        self.items: list[list[int]] = []
        self.free: list[int] = []
        self._best_fit()

    def _best_fit(self) -> None:
        """Largest piece first, each into the fullest bin that still takes it."""
        open_bins: list[tuple[int, int]] = []
        for item in sorted(range(len(self.sizes)), key=lambda i: (-self.sizes[i], i)):
            size = self.sizes[item]
            at = bisect_left(open_bins, (size, -1))
            if at < len(open_bins):
                free, chosen = open_bins.pop(at)
                self.items[chosen].append(item)
            else:
                free, chosen = self.capacity, len(self.items)
                self.items.append([item])
                self.free.append(0)
            self.free[chosen] = free - size
            if free > size:
                insort(open_bins, (free - size, chosen))

    def _offers(self, bin: int) -> tuple[dict[int, list[int]], int]:
        """Pieces of a bin by size, and the sizes that one or two of them have together.

        The second is a number whose bit n is set for size n. Sizes that differ add up to
        the capacity at most, so there are few of them, however many pieces a bin holds.
        """
        by_size: dict[int, list[int]] = {}
        for item in self.items[bin]:
            by_size.setdefault(self.sizes[item], []).append(item)
        ones = sum(1 << size for size in by_size)
        sums = ones
        for size, items in by_size.items():
            sums |= (ones if len(items) > 1 else ones ^ 1 << size) << size
        return by_size, sums

    def _exchange(self, fuller: int, emptier: int, offers: tuple[dict[int, list[int]], int]) -> bool:
        """The exchange that fills ``fuller`` most: a move, one for one, or two for one."""
        room = self.free[fuller]
        theirs, sums = offers
        gain, given, wanted = 0, [], 0
        for back, ours in {0: [], **{self.sizes[i]: [i] for i in self.items[fuller]}}.items():
            most = (sums & (2 << room + back) - 1).bit_length() - 1
            if most - back > gain:
                gain, given, wanted = most - back, ours, most
        if not gain:
            return False
        if wanted in theirs:
            taken = theirs[wanted][:1]
        else:
            one = next(n for n in theirs if wanted - n in theirs and (2 * n != wanted or len(theirs[n]) > 1))
            taken = [theirs[one][0], theirs[wanted - one][-1]]
        self.items[fuller] = [i for i in self.items[fuller] if i not in given] + taken
        self.items[emptier] = [i for i in self.items[emptier] if i not in taken] + given
        self.free[fuller] -= gain
        self.free[emptier] += gain
        return True

    def improve(self) -> None:
        """Exchange between underfull bins while that raises the sum of squared fills.

        The emptiest bin gives, the others take, fullest first: with fills f >= e, moving
        g tokens from e to f adds 2g(f - e + g) to the sum, so each exchange gains.
        """
        under = sorted((b for b, free in enumerate(self.free) if free), key=lambda b: self.free[b])
        while len(under) > 1:
            emptiest = under.pop()
            offers = self._offers(emptiest)
            for other in under:
                while self.items[emptiest] and self.free[other] and self._exchange(other, emptiest, offers):
                    offers = self._offers(emptiest)
                if not self.items[emptiest]:
                    break
            under = sorted((b for b in under if self.free[b]), key=lambda b: self.free[b])


def _group_packer(capacity: int, hand_on: int):
    return lambda table: _pack_group(table, capacity, hand_on)


def _pack_group(table: pa.Table, capacity: int, hand_on: int) -> pa.Table:
    """Give each row of a group a bin and a place in it, and say whether that is settled.

    Not settled are the emptiest underfull bins, with ``hand_on`` rows at most.
    """
    lengths = table.column("length").to_numpy()
    bins = Bins(lengths, capacity)
    bins.improve()
    number = np.empty(len(lengths), dtype=np.int64)
    offset = np.empty(len(lengths), dtype=np.int64)
    settled = np.empty(len(lengths), dtype=bool)
    for b in sorted(range(len(bins.items)), key=lambda b: -bins.free[b]):
        items = bins.items[b]
        keep = bins.free[b] == 0 or len(items) > hand_on
        hand_on = 0 if keep else hand_on - len(items)
        place = 0
        for item in items:
            number[item], offset[item], settled[item] = b, place, keep
            place += int(lengths[item])
    for name, values in (("bin", number), ("offset", offset), ("settled", settled)):
        table = table.set_column(table.schema.get_field_index(name), name, pa.array(values))
    return table


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. Numbers of sequences are unique
    but not consecutive. All other columns pass through. ``pieces`` is read more than
    once and should be a stored table.
    """
    given = [c for c in pieces.columns if c.lower() not in ("sequence_id", "offset")]
    rows = pieces.select(
        F.struct(*given).alias("row"), F.col("length").cast("long").alias("length"),
        F.lit(0).cast("long").alias("bin"), F.lit(0).cast("long").alias("offset"), F.lit(False).alias("settled"),
    )
    done, level = [], 0
    while True:
        groups = groups_for(rows.count(), group_pieces)
        hand_on = int(group_pieces * HANDED_ON) if groups > 1 else 0
        # A seeded draw over stored rows: a retried task deals them the same way.
        dealt = rows.withColumn("group", F.floor(F.rand(seed=level) * groups))
        packed = staged(
            dealt.groupBy("group").applyInArrow(by_group(_group_packer(capacity, hand_on)), dealt.schema), f"packed-{level}")
        done.append(packed.where("settled").withColumn(
            "sequence_id", F.xxhash64(F.concat_ws("-", F.lit(level), "group", "bin"))))
        if groups == 1:
            break
        rows = packed.where("not settled").drop("group")
        level += 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.select("row.*", "sequence_id", "offset")
