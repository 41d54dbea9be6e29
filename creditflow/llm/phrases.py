"""Word phrases that occur together more often than their parts would suggest.

The texts are read as a weighted de Bruijn graph. Each word starts one gram of up to
four words, and equal grams are summed up to one weighted edge, which leads from its
first three words to its last three. Counts of shorter phrases needn't be gathered:
a phrase occurs as often as edges start with it. Where a piece of text ends, shorter
grams make up for the missing edges.

Most runs of words are too rare to be part of any phrase asked for. So pairs are counted
first, by hash, and those that may be frequent are marked in a bitmap of fixed size. Then
come runs of three words whose pairs are both marked, as in a large corpus most pairs are
frequent while most longer runs stay rare. A gram ends before a rare run as it does at the
end of a piece. A full bitmap or equal hashes only let more grams through; counts are
exact in any case.

Edges that follow each other without a branch belong to one fixed passage. Such unary
paths are put together by doubling, so that a long one takes few rounds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged

END = b"."  # stands for the end of a piece, since no word holds a full stop
_TO_SPACES = bytes.maketrans(b"\t,;:!?\n\x0b\x0c\r", b" .........")
_FACTOR, _SHIFT = np.uint64(0x9E3779B97F4A7C15), np.uint64(29)
BITMAP_BITS = 26  # 8 MB
# Runs of up to so many words are counted first. Few longer ones are rare if all in them are frequent.
MARKED_WORDS = 3
# Grams that a task sums up before it hands them on.
HELD_GRAMS = 200_000
# The best phrases of a language are found among those of so many shares.
SHARES = 32


def words_and_ends(texts: Iterable[bytes | None]) -> list[bytes]:
    """Lower-case words of UTF-8 texts one after another, with ``END`` between pieces."""
    return b" . ".join((text or b"").lower().translate(_TO_SPACES).replace(b".", b" . ") for text in texts).split()


def _runs(words: list[bytes], lang: str, longest: int, bitmap: np.ndarray,
          marked: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For two to ``longest`` words, the hash of the run that starts at each word, and whether it may be frequent.

    Such a run lies in one piece, and no run inside it is known to be rare. ``bitmap`` tells
    that of runs of up to ``marked`` words.
    """
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    possible = hashed != np.uint64(xxhash.xxh3_64_intdigest(END))
    for size in range(2, longest + 1):
        hashed = (hashed[:-1] * _FACTOR + hashed[1:]) ^ np.uint64(xxhash.xxh3_64_intdigest(lang))
        hashed *= _FACTOR
        hashed ^= hashed >> _SHIFT
        possible = possible[:-1] & possible[1:]
        if size <= marked:
            bits = hashed & np.uint64(64 * len(bitmap) - 1)
            possible &= (bitmap[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)) == 1
        yield hashed, possible


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    texts: dict[str, list[bytes | None]] = {}
    for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
        texts.setdefault(lang, []).append(text)
    for lang, given in texts.items():
        yield lang, words_and_ends(given)


def _mark_frequent(texts: DataFrame, size: int, min_count: int, bitmap: np.ndarray) -> np.ndarray:
    """Add all runs of ``size`` words with at least ``min_count`` occurrences, and maybe others, to a bitmap of the shorter ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, words in _by_language(batch):
                if len(words) >= size:
                    *_, (runs, possible) = _runs(words, lang, size, bitmap, size - 1)
                    found, n = np.unique(runs[possible], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["run", "n"])

    frequent = (texts.mapInArrow(count, "run bigint, n bigint").groupBy("run").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_count).withColumn("bit", F.col("run").bitwiseAND(64 * len(bitmap) - 1)))
    marks = (frequent.groupBy(F.shiftright("bit", 6).alias("at"))
             .agg(F.expr("bit_or(shiftleft(1L, int(bit & 63)))").alias("bits")))
    found = np.zeros(len(bitmap), np.int64)
    for row in marks.toLocalIterator():  # at most the bitmap itself
        found[row["at"]] = row["bits"]
    return bitmap | found.view(np.uint64)


def weighted_edges(texts: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang``, ``gram`` and ``n``: the longest gram without a rare run that starts at each word, summed up."""
    marked = min(longest, MARKED_WORDS)
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), np.uint64)
    for size in range(2, marked + 1):
        bitmap = _mark_frequent(texts, size, min_count, bitmap)

    def grams(words: list[bytes], lang: str) -> Iterator[bytes]:
        length = np.ones(len(words), np.int64)
        for _, possible in _runs(words, lang, longest, bitmap, marked):
            length[:len(possible)] += possible
        for at, size in enumerate(length.tolist()):
            if size > 1:
                yield b" ".join(words[at:at + size])
            elif words[at] != END:
                yield words[at]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, Counter] = {}
        for batch in batches:
            for lang, words in _by_language(batch):
                if words:
                    held.setdefault(lang, Counter()).update(grams(words, lang))
            if sum(map(len, held.values())) > HELD_GRAMS:
                yield from summed(held)
                held = {}
        yield from summed(held)

    def summed(held: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, counts in held.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts)), pa.array(counts.keys(), pa.binary()),
                                              pa.array(counts.values(), pa.int64())], ["lang", "gram", "n"])

    counted = texts.mapInArrow(count, "lang string, gram binary, n bigint")
    return counted.groupBy("lang", F.col("gram").cast("string").alias("gram")).agg(F.sum("n").alias("n"))


def fixed_passages(edges: DataFrame) -> DataFrame:
    """Edges put together to the passages that they can only occur in.

    ``edges`` has ``lang`` and ``phrase``, all of equally many words. Returns them with
    ``passage``: the phrase with all words that follow or precede it without a branch.
    Edges of a closed ring have none.
    """
    drop = "substring_index(phrase, ' ', {} (size(split(phrase, ' ')) - 1))"
    ends = edges.select("lang", "phrase", F.expr(drop.format("")).alias("start"), F.expr(drop.format("-")).alias("stop"))
    arriving = ends.groupBy("lang", F.col("stop").alias("node")).agg(F.count("*").alias("n_in"), F.min("phrase").alias("before"))
    leaving = ends.groupBy("lang", F.col("start").alias("node")).agg(F.count("*").alias("n_out"), F.min("phrase").alias("phrase"))
    links = arriving.where("n_in = 1").join(leaving.where("n_out = 1"), ["lang", "node"]).select("lang", "phrase", "before")
    at = staged(edges.select("lang", "phrase").join(links, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("first"),
        F.when(F.col("before").isNotNull(), 1).otherwise(0).alias("steps")), "passages")
    open_before = None
    while True:
        behind = at.select("lang", F.col("phrase").alias("first"), F.col("first").alias("further"), F.col("steps").alias("more"))
        joined = staged(at.join(behind, ["lang", "first"]), "passages")
        still_open = joined.where("more > 0").count()
        at = joined.select("lang", "phrase", F.col("further").alias("first"), (F.col("steps") + F.col("more")).alias("steps"))
        if still_open in (0, open_before):  # whoever is still open now goes round in a ring
            break
        open_before = still_open
    closed = joined.where("more = 0").select("lang", "phrase", "first", "steps")
    last_word = F.substring_index("phrase", " ", -1)
    passages = closed.groupBy("lang", "first").agg(F.array_sort(F.collect_list(
        F.struct("steps", F.when(F.col("steps") == 0, F.col("phrase")).otherwise(last_word).alias("text")))).alias("parts"))
    passages = passages.select("lang", "first", F.array_join("parts.text", " ").alias("passage"))
    return closed.join(passages, ["lang", "first"]).select("lang", "phrase", "passage")


def _counts(edges: DataFrame, min_count: int) -> DataFrame:
    """``lang``, ``phrase``, number of ``words`` and ``n`` of all frequent phrases, from the edges that start with them."""
    words = F.size(F.split("gram", " "))
    started = edges.select("lang", "gram", "n", F.explode(F.sequence(F.lit(1), words)).alias("words"))
    return (started.select("lang", F.expr("substring_index(gram, ' ', words)").alias("phrase"), "words", "n")
            .groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def collocations(docs: DataFrame, top: int, min_count: int, longest: int = 4, contained_percent: int = 80,
                 scale: int = 2_000_000, text: str = "text", lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of each language, by how much of their parts' occurrences they make up.

    Phrases have two to ``longest`` words within a piece of text and at least ``min_count``
    occurrences. A phrase is cut in two at the place with the lowest score, ``scale`` times
    its count over the summed counts of both parts, rounded down. Phrases that mostly occur
    inside one longer phrase are left out. Null text counts as empty, and a null language
    as ``und``. Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the parts' counts
    ``l`` and ``r``, the language's number of words ``n``, ``score``, and the ``passage``
    around a longest phrase if it occurs in no other.
    """
    prepare(docs)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text).cast("string").cast("binary").alias("text"))
    edges = staged(weighted_edges(texts, min_count, longest), "phrase-edges")
    totals = edges.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = staged(_counts(edges, min_count), "phrases")

    # Of two nested phrases the longer is never the more frequent, so one word more tells for all.
    shorter = "substring_index(phrase, ' ', {}(words - 1))"
    longer = (frequent.where("words > 2")
              .select("lang", F.explode(F.array(F.expr(shorter.format("")), F.expr(shorter.format("-")))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("longer")))
    own = (frequent.where("words > 1").join(longer, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * F.col("longer") < contained_percent * F.col("n"))))
    cuts = own.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
    part = frequent.select("lang", F.col("phrase").alias("part"), "n")
    cuts = (cuts.withColumn("part", F.expr("substring_index(phrase, ' ', k)"))
            .join(part.withColumnRenamed("n", "l"), ["lang", "part"])
            .withColumn("part", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(part.withColumnRenamed("n", "r"), ["lang", "part"]))
    score = F.expr(f"(cast({scale} as decimal(10, 0)) * cast(a as decimal(19, 0))) div cast(l + r as decimal(19, 0))")
    scored = (cuts.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.*"))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = scored.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES)))
    for keys in (["lang", "share"], ["lang"]):  # no task gets all phrases of a language
        shares = shares.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).where(F.col("rank") <= top)
    passages = fixed_passages(frequent.where(F.col("words") == longest))
    return (shares.join(totals, "lang").join(passages, ["lang", "phrase"], "left")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score", "passage"))
