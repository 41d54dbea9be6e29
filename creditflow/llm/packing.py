"""Best-fit decreasing packing of tokenised documents into training sequences.

Best-fit decreasing looks only at lengths, and there are never more distinct
lengths than a sequence has tokens. So the plan is made once for the whole corpus
from the number of pieces of each length: a segment tree over the remaining
capacities finds the tightest open sequence in logarithmic time, and equal pieces
are placed as runs. The result is the packing that placing every piece one by one
would give, while the work on the driver doesn't grow with the corpus. Executors
then number the pieces of each length and look their places up in the plan.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections import defaultdict
from functools import cached_property
from typing import TYPE_CHECKING, NamedTuple
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import held, prepare, staged

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# Words whose ids a worker remembers; at about 200 bytes each.
REMEMBERED_WORDS = 350_000
# Their total length, which matters where text has few spaces.
REMEMBERED_BYTES = 8_000_000

# Byte-level vocabularies write each byte as a character: printable ones as they are in
# Latin-1, the others as the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARACTERS = {byte: 256 + i for i, byte in enumerate(b for b in range(256) if b not in _PRINTABLE)}


# Parts of lower-case words that are encoded separately, and the line ends between words.
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|[0-9]|\n|(?:[^\w\n]|_)+")
# ASCII characters that are no letters.
_SIGNS = "".join(c for c in map(chr, range(128)) if not c.isalpha())


def _ranks(path: str) -> dict[bytes, int]:
    """The vocabulary's ids by their bytes, where a space stands for the end of a word.

    Ids rise in the order of merges. A last byte with the end mark is below all of them, so
    merging by rank joins the mark first, which is where the vocabulary's own merges start.
    """
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    byte_of = {chr(byte): byte for byte in _PRINTABLE} | {chr(c): byte for byte, c in BYTE_CHARACTERS.items()}
    mark = model["end_of_word_suffix"]
    ranks = {}
    for token, rank in model["vocab"].items():
        letters = token.removesuffix(mark)
        ranks[bytes(map(byte_of.__getitem__, letters or token)) + b" " * (0 < len(letters) < len(token))] = rank
    return ranks


class WordIds(dict):
    """Ids of white-space separated words as little-endian unsigned 32-bit bytes.

    Words and texts are UTF-8. The tokenizer drops white space and never joins words
    across it, so a text's ids are those of its words one after another.
    """

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        ranks = _ranks(path)
        self.line_end = ranks[b"\n "]
        self.merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.size = 0

    @cached_property
    def tokenizer(self) -> Tokenizer:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text. Arrow splits and joins, so only distinct words are looked up one by one."""
        unchecked = pc.CastOptions(pa.string(), allow_invalid_utf8=True)
        split = pc.ascii_split_whitespace(pc.cast(pa.array(texts, pa.binary()), options=unchecked))
        words = split.values.cast(pa.binary()).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        if len(self) > REMEMBERED_WORDS or self.size > REMEMBERED_BYTES:
            self.clear()
            self.size = 0
        new = [word for word in distinct if word not in self]
        self.size += sum(map(len, new))
        self.learn(new)
        ids = pa.array(map(self.__getitem__, distinct), pa.binary()).take(words.indices)
        return pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist()

    def learn(self, words: list[bytes]) -> None:
        """Encode ``words``; those with nothing to normalise but case need only the merges."""
        plain, rest = [], []
        for word in words:
            (plain if self._is_plain(word) else rest).append(word)
        if plain:
            # One call for all words, each on a line of its own.
            parts = PARTS.findall(b"\n".join([*plain, b""]).decode().lower())
            ids = self.merges.encode_to_numpy(" ".join([*parts, ""]))
            ends = np.flatnonzero(ids == self.line_end) * 4
            ids = ids.astype("<u4").tobytes()
            self.update(zip(plain, map(ids.__getitem__, map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist()))))
        for start in range(0, len(rest), 20_000):
            part = rest[start:start + 20_000]
            encoded = self.tokenizer.encode_batch_fast([word.decode("utf-8", "replace") for word in part],
                                                       add_special_tokens=False)
            self.update((word, _packed(e.ids)) for word, e in zip(part, encoded))

    @staticmethod
    def _is_plain(word: bytes) -> bool:
        if b"<|" in word:  # could be a special token
            return False
        if word.isascii():
            return True
        # The lower case of a capital sigma depends on its neighbours in Python only.
        letters = word.decode("utf-8", "replace")
        return letters.strip(_SIGNS).isalpha() and "\u03a3" not in letters and is_normalized("NFC", letters)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def word_ids(path: str) -> WordIds:
    """The worker's tokenizer for ``path``, loaded once per process."""
    return held(f"word ids {path}", lambda: WordIds(path))


def tokenised_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                     text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens, each document closed by ``end_id``.

    Returns ``doc_id, piece, start, length, ids_crc32, ids``, the ids as little-endian unsigned 32-bit
    integers. Null text counts as empty and gives one piece that holds only ``end_id``.
    """
    end, width = np.uint32(end_id).tobytes(), 4 * capacity

    @F.arrow_udf("array<binary>")
    def pieces(texts: pa.Array) -> pa.Array:
        documents = [ids + end for ids in word_ids(tokenizer).encode([t or b"" for t in texts.to_pylist()])]
        return pa.array([[ids[at:at + width] for at in range(0, len(ids), width)] for ids in documents],
                        pa.list_(pa.binary()))

    return (docs.select(F.col(doc_id).alias("doc_id"), pieces(F.col(text).cast("binary")).alias("pieces"))
            .select("doc_id", F.posexplode("pieces").alias("piece", "ids"))
            .select("doc_id", "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    F.shiftright(F.octet_length("ids"), 2).cast("long").alias("length"),
                    F.crc32("ids").alias("ids_crc32"), "ids"))


class Run(NamedTuple):
    """Equal pieces, ``per_sequence`` to each sequence from ``sequence`` on, starting at ``offset`` there."""

    length: int
    first: int
    pieces: int
    sequence: int
    per_sequence: int
    offset: int


class CapacityTree:
    """Segment tree over remaining capacities that marks those some open sequence has."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.marked = [False] * (2 * self.leaves)

    def mark(self, remaining: int, is_open: bool) -> None:
        node = self.leaves + remaining
        self.marked[node] = is_open
        while node > 1:
            node //= 2
            self.marked[node] = self.marked[2 * node] or self.marked[2 * node + 1]

    def tightest(self, needed: int) -> int | None:
        """The smallest marked capacity that is at least ``needed``."""
        node = self.leaves + needed
        if self.marked[node]:
            return needed
        while node > 1:
            if node % 2 == 0 and self.marked[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.marked[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def best_fit_decreasing(counts: dict[int, int], capacity: int) -> list[Run]:
    """Place ``counts[length]`` pieces of each length; longest first, each in the tightest open sequence."""
    tree, open_at, runs, opened = CapacityTree(capacity), defaultdict(list), [], 0

    def leave_open(remaining: int, first: int, sequences: int) -> None:
        if sequences and remaining:
            open_at[remaining].append((first, sequences))
            tree.mark(remaining, True)

    for length in sorted(counts, reverse=True):
        placed = 0
        while left := counts[length] - placed:
            remaining = tree.tightest(length)
            if remaining is None:
                needed = -(-left // (capacity // length))
                leave_open(capacity, opened, needed)
                opened, remaining = opened + needed, capacity
            first, sequences = open_at[remaining].pop()
            if not open_at[remaining]:
                tree.mark(remaining, False)
            # A sequence that still has room after a piece is now the tightest, so it fills up first.
            each = remaining // length
            full = min(sequences, left // each)
            if full:
                runs.append(Run(length, placed, full * each, first, each, capacity - remaining))
                leave_open(remaining - each * length, first, full)
            placed, rest = placed + full * each, left - full * each
            if full < sequences:
                if rest:
                    runs.append(Run(length, placed, rest, first + full, rest, capacity - remaining))
                    leave_open(remaining - rest * length, first + full, 1)
                    placed, full = placed + rest, full + 1
                leave_open(remaining, first + full, sequences - full)
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (any columns, with ``length`` from 1 to ``capacity``) with ``sequence_id`` and ``offset``."""
    # Stored with their numbers, so that every later step sees the same order.
    pieces = staged(pieces.withColumn("number", F.monotonically_increasing_id())
                    .withColumn("part", F.shiftright("number", 33)), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {row["length"]: row["n"] for row in  # at most ``capacity`` rows
              by_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(best_fit_decreasing(counts, capacity), np.int64).reshape(-1, len(Run._fields))
    keys = (runs[:, 0] << 48) + runs[:, 1]  # lengths fall and first pieces rise from run to run
    order = np.argsort(keys)
    runs, keys = runs[order], keys[order]

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        run = runs[np.searchsorted(keys, (length << 48) + rank, side="right") - 1]
        inside = rank - run[:, 1]
        return pa.StructArray.from_arrays(
            [pa.array(run[:, 3] + inside // run[:, 4]), pa.array(run[:, 5] + inside % run[:, 4] * length)],
            ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    inside = Window.partitionBy("length", "part").orderBy("number")
    ranked = (pieces.withColumn("inside", F.row_number().over(inside) - 1)
              .join(starts, ["length", "part"])
              .withColumn("place", place("length", F.col("before") + F.col("inside"))))
    return ranked.select(*[c for c in pieces.columns if c not in ("number", "part")], "place.*")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048,
                   text: str = "text", doc_id: str = "doc_id", with_ids: bool = True) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences of ``capacity`` tokens as best fit gives.

    Each piece comes with its token ids, so a sequence is the ``ids`` of its pieces in the order
    of ``offset``. Without ``with_ids`` only their checksum is stored, which is enough for places.
    Only documents longer than a sequence are cut. Repeated rows and null ids are packed like
    all others; an empty table gives an empty result.
    """
    prepare(docs)
    pieces = tokenised_pieces(docs, tokenizer, capacity, text=text, doc_id=doc_id)
    return pack(pieces if with_ids else pieces.drop("ids"), capacity)
