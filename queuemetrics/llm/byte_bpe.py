"""Byte-level BPE: texts to token ids and back.

A text is split by a pattern, and each match is encoded on its own. The merge ranks
are compiled into a finite-state transducer over bytes. It starts as the
nondeterministic machine that may end a token at any byte, provided the token can
stand next to the one before it: merging the bytes of the two gives the same two
tokens. Its subsets of states are determinised when a text first reaches them. For
each byte the machine puts out the token that ends there, if the match ended there too.
Just one token can be that. What precedes the last token of a match is encoded as if it
stood alone, so the tokens are read off from the end.

Decoding streams: blocks of ids become bytes, and an incremental UTF-8 decoder holds
back a character that is split between blocks.

Null texts encode to no ids; null ids decode to an empty text. Texts are processed
whole, however long.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
from itertools import chain
from typing import Iterable, Iterator, Optional

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from queuemetrics.llm.common import RecentTable, list_array, once, texts_of, worker_table

# The split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# What a worker keeps in memory: some 3 KB for a state with what belongs to it, 250 bytes for a match.
MAX_STATES = 80_000
MAX_MATCHES = 150_000
DECODE_BLOCK = 65_536
# Below a node with so few tokens, it is settled at once which of them can follow.
FEW_TOKENS = 3

NEVER = 1 << 60


def merge_steps(data: bytes, ranks: dict[bytes, int]) -> Iterator[tuple[list[bytes], int]]:
    """Merge the adjacent parts with the lowest rank, leftmost first, until none can merge.

    Yields the parts before each merge with the rank of that merge, and last the
    parts that remain, with ``NEVER``.
    """
    parts = [data[i:i + 1] for i in range(len(data))]
    while True:
        pairs = [ranks.get(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        rank = min(pairs, default=NEVER)
        yield parts, rank
        if rank == NEVER:
            return
        at = pairs.index(rank)
        parts = parts[:at] + [parts[at] + parts[at + 1]] + parts[at + 2:]


class MergeTransducer:
    """Encodes byte strings with merge ranks; grows its states as texts need them."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.fits: dict[int, bool] = {}
        self.edges: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.children: list[dict[int, int]] = [{}]
        self.ends: list[Optional[int]] = [None]
        for token, rank in ranks.items():
            node = 0
            for byte in token:
                below = self.children[node].get(byte)
                if below is None:
                    below = self.children[node][byte] = len(self.children)
                    self.children.append({})
                    self.ends.append(None)
                node = below
            self.ends[node] = rank
        # The tokens below each node, or None for more than a few. Children have higher numbers.
        self.few: list[Optional[tuple[int, ...]]] = [()] * len(self.children)
        for node in reversed(range(len(self.children))):
            tokens: tuple[int, ...] = ()
            for below in self.children[node].values():
                more = self.few[below]
                if more is None or len(tokens) + len(more) >= FEW_TOKENS + (self.ends[below] is None):
                    break
                tokens += more if self.ends[below] is None else (self.ends[below], *more)
            else:
                self.few[node] = tokens
                continue
            self.few[node] = None
        self._reset()

    def _reset(self) -> None:
        # A state is its ways of reading the bytes so far: the last whole token and the node below it.
        self.ways: list[tuple[tuple[Optional[int], int], ...]] = [((None, 0),)]
        self.states = {self.ways[0]: 0}
        # By 256 * state + byte: 256 * next state, and the token that ends there.
        self.moves: dict[int, tuple[int, int]] = {}

    def _edge(self, token: int, end: int) -> list[tuple[bytes, int]]:
        """The parts that lie at one end (0 or -1) of a token while it is merged from
        bytes, each with the rank of the merge that consumes it."""
        known = self.edges.get((token, end))
        if known is None:
            lasts: dict[bytes, int] = {}
            for parts, rank in merge_steps(self.tokens[token], self.ranks):
                lasts[parts[end]] = max(rank, lasts.get(parts[end], 0))
            known = self.edges[token, end] = list(lasts.items())
        return known

    def _fit(self, left: Optional[int], right: int) -> bool:
        """Whether no merge crosses the border when both tokens are merged from bytes
        side by side, so that the pair encodes to itself."""
        if left is None:
            return True
        pair = left << 32 | right
        known = self.fits.get(pair)
        if known is None:
            if len(self.fits) > 4 * MAX_STATES:
                self.fits.clear()
            before, after = self._edge(left, -1), self._edge(right, 0)
            i = j = 0
            while True:
                (a, a_ends), (b, b_ends) = before[i], after[j]
                across = self.ranks.get(a + b, NEVER)
                # Of equal ranks the leftmost merges first: the left token's own
                # merge precedes one across the border, which precedes the right's.
                if across < NEVER and across < a_ends and across <= b_ends:
                    known = False
                    break
                if a_ends == b_ends == NEVER:
                    known = True
                    break
                if a_ends <= b_ends:
                    i += 1
                else:
                    j += 1
            self.fits[pair] = known
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        children, ends = self.children, self.ends
        ways = []
        token = None
        for last, node in self.ways[state >> 8]:
            below = children[node].get(byte)
            if below is None:
                continue
            few = self.few[below]
            if few is None:
                ways.append((last, below))
            elif few:
                # States that differ only in a last token that no longer matters are one.
                fit = [self._fit(last, end) for end in few]
                if all(fit):
                    ways.append((None, below))
                elif any(fit):
                    ways.append((last, below))
            # Only one last token can be right for the bytes so far.
            if token is None and (end := ends[below]) is not None and self._fit(last, end):
                token = end
        ways.append((token, 0))
        ways = tuple(ways)
        after = self.states.get(ways)
        if after is None:
            after = self.states[ways] = len(self.ways)
            self.ways.append(ways)
        move = self.moves[state | byte] = (after << 8, token)
        return move

    def encode(self, data: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        if len(self.ways) > MAX_STATES:
            self._reset()
        known = self.moves.get
        state, lasts = 0, []
        for byte in data:
            state, token = known(state | byte) or self._move(state, byte)
            lasts.append(token)
        # The last token of the whole is certain, and so is that of what stands before it.
        out, at = [], len(data)
        while at:
            token = lasts[at - 1]
            out.append(token)
            at -= len(self.tokens[token])
        return tuple(out[::-1])


def read_tokens(rank_file: bytes) -> dict[int, bytes]:
    """The bytes of each token id of a rank file (lines of base64 token and rank)."""
    pairs = (line.split() for line in rank_file.splitlines() if line.strip())
    return {int(rank): base64.b64decode(token) for token, rank in pairs}


class Decoder:
    """Turns token ids back into text. It needs no merges, so it stays small."""

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens

    def decode_stream(self, blocks: Iterable[Iterable[int]]) -> Iterator[str]:
        """Text of blocks of ids as it becomes certain; malformed bytes become U+FFFD."""
        utf8 = codecs.getincrementaldecoder("utf-8")(errors="replace")
        for block in blocks:
            yield utf8.decode(b"".join(map(self.tokens.__getitem__, block)))
        yield utf8.decode(b"", final=True)

    def decode(self, ids: np.ndarray) -> str:
        blocks = (ids[i:i + DECODE_BLOCK].tolist() for i in range(0, len(ids), DECODE_BLOCK))
        return "".join(self.decode_stream(blocks))


class ByteBpe(Decoder):
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        super().__init__(read_tokens(rank_file))
        self.transducer = MergeTransducer({token: rank for rank, token in self.tokens.items()})
        self.matches = RecentTable(lambda match: self.transducer.encode(match.encode("utf-8")), MAX_MATCHES)
        self.find = regex.compile(pattern).findall

    def encode(self, text: str) -> np.ndarray:
        ids = chain.from_iterable(map(self.matches.__getitem__, self.find(text)))
        return np.fromiter(ids, dtype=np.int32)


def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    """The codec of this worker process, built once for all its tasks."""
    key = hashlib.sha256(rank_file + pattern.encode()).digest()
    return worker_table(("codec", key), lambda: ByteBpe(rank_file, pattern))


def _decoder(rank_file: bytes) -> Decoder:
    """The same for a worker that only decodes."""
    return worker_table(("decoder", hashlib.sha256(rank_file).digest()), lambda: Decoder(read_tokens(rank_file)))


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def _id_lists(ids: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate(ids) if ids else np.empty(0, np.int32)
    return list_array(flat, np.array([len(i) for i in ids], dtype=np.int64), pa.int32())


def encode_text(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids (array<int>) of each text."""

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file, pattern)
        return _id_lists([codec.encode(text) for text in texts_of(texts)])

    return once(encode, "array<int>")(text)


def decode_ids(ids: Column, rank_file: bytes) -> Column:
    """Text of each list of token ids."""

    def decode(lists: pa.Array) -> pa.Array:
        decoder = _decoder(rank_file)
        empty = np.empty(0, np.int32)
        return pa.array([
            decoder.decode(one.values.to_numpy(zero_copy_only=False) if one.is_valid else empty) for one in lists
        ], type=pa.string())

    return once(decode, "string")(ids)


def round_trip(text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """A struct of the token ids (``ids``) of each text and the text that they decode to (``decoded``).

    For checking an encoding: one worker does both, instead of one for each direction.
    """

    def both(texts: pa.Array) -> pa.Array:
        codec = _codec(rank_file, pattern)
        ids = [codec.encode(text) for text in texts_of(texts)]
        decoded = pa.array(map(codec.decode, ids), type=pa.string())
        return pa.StructArray.from_arrays([_id_lists(ids), decoded], names=["ids", "decoded"])

    return once(both, "struct<ids:array<int>,decoded:string>")(text)
