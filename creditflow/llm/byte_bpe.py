"""Byte-level byte-pair encoding in linear time, and decoding.

A sequence of tokens is what the merge rules give exactly when every two
neighbours are: merging their joined bytes must give the two tokens back. So an
automaton over the vocabulary finds all tokens in a piece of text in one pass,
the longest match is tried first, and a token that its left neighbour doesn't
accept is replaced by a shorter one or by going back. The neighbour test is
remembered for each pair. Positions that lead nowhere are never tried twice,
which bounds the work by the text's length whatever the text.
"""

from __future__ import annotations

import base64
from hashlib import sha256

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# Splits text before encoding; pieces are encoded separately.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces and pairs whose results a worker remembers, at about 200 bytes each.
REMEMBERED = 300_000
# Above every rank: a merge that doesn't happen.
NEVER = 1 << 62
# In place of a token: none fits, and the text's end.
NONE, END = -1, -2

_encoders: dict[tuple[str, str], ByteEncoder] = {}


class ByteEncoder(dict):
    """Encoder for one rank file; as a dict it remembers the ids of pieces as bytes."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        with open(path, "rb") as file:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(pattern).findall
        self.pairs: dict[tuple[int, int], bool] = {}
        self.borders: dict[tuple[int, int], list[tuple[bytes, int]]] = {}
        self.lengths = {rank: len(token) for token, rank in self.ranks.items()}
        self.shorter = {rank: self._shorter(token) for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (len(token) - 1, rank))  # a character per byte
        self.automaton.make_automaton()

    def _shorter(self, token: bytes) -> int:
        """The next shorter token that ``token`` starts with."""
        prefixes = (self.ranks.get(token[:end]) for end in range(len(token) - 1, 0, -1))
        return next((rank for rank in prefixes if rank is not None), NONE)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
        if len(self) >= REMEMBERED:
            self.clear()
        if len(piece) <= 64:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        longest = [NONE] * len(piece)  # of the tokens that start at each byte
        for end, (back, rank) in self.automaton.iter(piece.decode("latin-1")):
            longest[end - back] = rank
        longest.append(END)
        lengths, shorter, fit, pairs = self.lengths, self.shorter, self.fit, self.pairs
        ids: list[int] = []
        at, rank = 0, longest[0]
        while rank != END:
            while rank != NONE:
                to = at + lengths[rank]
                if longest[to] != NONE:
                    if not ids:
                        break
                    pair = (ids[-1], rank)
                    if pairs[pair] if pair in pairs else fit(*pair):
                        break
                rank = shorter[rank]
            if rank == NONE:
                longest[at] = NONE  # a dead end for every way here, as there is only one
                last = ids.pop()
                at, rank = at - lengths[last], shorter[last]
            else:
                ids.append(rank)
                at, rank = to, longest[to]
        return ids

    def fit(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' joined bytes gives these two tokens."""
        if len(self.pairs) >= REMEMBERED:
            self.pairs.clear()
        fits = self.pairs[left, right] = self._stay_apart(left, right)
        return fits

    def _stay_apart(self, left: int, right: int) -> bool:
        """Follow the parts at the common border while both tokens grow, lowest rank first.

        They merge across the border if that has a lower rank than both sides' next
        growth. Of equal ranks the leftmost merge comes first.
        """
        ends, begins = self.border(left, -1), self.border(right, 0)
        i = j = 0
        while True:
            (end, end_grows), (begin, begin_grows) = ends[i], begins[j]
            across = self.ranks.get(end + begin, NEVER)
            if across < end_grows and across <= begin_grows and across < NEVER:
                return False
            if end_grows == begin_grows == NEVER:
                return True
            if end_grows <= begin_grows:
                i += 1
            else:
                j += 1

    def border(self, token: int, side: int) -> list[tuple[bytes, int]]:
        """The parts at a token's last (-1) or first (0) byte as it grows, each with the rank of its growth."""
        if (token, side) not in self.borders:
            text = self.tokens[token]
            grown = [(text, NEVER)]
            if len(text) > 1:
                part = self.ranks[self.last_parts(text, token)[side]]
                inner = self.border(part, side)
                grown = [*inner[:-1], (inner[-1][0], token), *grown]
            self.borders[token, side] = grown
        return self.borders[token, side]

    def last_parts(self, text: bytes, rank: int) -> list[bytes]:
        """The parts of a token before its last merge: what merging with lower ranks leaves."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 2:
            lowest = min(range(len(parts) - 1), key=lambda i: self.ranks.get(parts[i] + parts[i + 1], rank))
            parts[lowest:lowest + 2] = [parts[lowest] + parts[lowest + 1]]
        return parts


def encoder(path: str, pattern: str = SPLIT_PATTERN) -> ByteEncoder:
    """The worker's encoder for a rank file, built once per process."""
    if (path, pattern) not in _encoders:
        _encoders[path, pattern] = ByteEncoder(path, pattern)
    return _encoders[path, pattern]


def encode(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Ids of ``text`` as binary, four little-endian bytes each; null counts as empty."""
    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode_text = encoder(ranks, pattern).encode
        return pa.array([encode_text(t or "") for t in texts.to_pylist()], pa.binary())

    return ids(text.cast("string"))


def decode(ids: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that ``ids`` stand for; null stays null."""
    @F.arrow_udf("binary")
    def texts(ids: pa.Array) -> pa.Array:
        decode_ids = encoder(ranks, pattern).decode
        return pa.array([None if i is None else decode_ids(i) for i in ids.to_pylist()], pa.binary())

    return texts(ids)


def round_trip(text: Column, ranks: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Encode and decode ``text``: struct of n_tokens, ids_sha256 and decoded_sha256."""
    result = pa.struct([("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string())])

    @F.arrow_udf("struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        coder = encoder(ranks, pattern)
        encoded = map(coder.encode, (t or "" for t in texts.to_pylist()))
        return pa.array([{"n_tokens": len(ids) // 4, "ids_sha256": sha256(ids).hexdigest(),
                          "decoded_sha256": sha256(coder.decode(ids)).hexdigest()} for ids in encoded], result)

    return digests(text.cast("string"))
