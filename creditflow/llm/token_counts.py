"""Unigram token counts of documents, with scores shared along a trie of words.

A unigram tokeniser cuts a word into the pieces with the highest total score.
The forward scores of a word's prefix don't depend on what follows, so the words
of a batch are walked as a trie, depth first: each prefix is scored once for all
words that share it, and a word's count is stored where it ends. Walking the
words in sorted order with a stack visits the trie's nodes in exactly that order
without keeping the trie itself.

A piece's score is the logarithm of its Zipf probability by its place in the
vocabulary. A character outside the vocabulary costs a byte token per UTF-8 byte.
"""

from __future__ import annotations

import math
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from creditflow.llm.staging import held

# Stands for the white space before a word, as in the vocabulary's pieces.
WORD_START = "▁"
# Words whose counts a worker remembers, at about 150 bytes each.
REMEMBERED_WORDS = 300_000
# Their total length, which matters where text has few spaces.
REMEMBERED_LETTERS = 8_000_000


def piece_scores(path: str) -> dict[str, float]:
    """Log probabilities of the ordinary pieces of a sentencepiece model."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ordinary = [i for i in range(model.get_piece_size())
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    # Single characters come last in the file but are the commonest pieces' fallback: order by score.
    ordinary.sort(key=lambda i: (-model.get_score(i), i))
    total = math.log(sum(1 / rank for rank in range(1, len(ordinary) + 1)))
    return {model.id_to_piece(i): -math.log(rank) - total for rank, i in enumerate(ordinary, 1)}


class WordCounts(dict):
    """Token counts of words under ``scores``, remembered between batches."""

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.size = 0
        self.longest = max(map(len, scores), default=1)
        self.byte_score = min(scores.values(), default=0.0) - 10.0

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text."""
        split = [text.split() for text in texts]
        if len(self) > REMEMBERED_WORDS or self.size > REMEMBERED_LETTERS:
            self.clear()
            self.size = 0
        new = sorted({word for words in split for word in words if word not in self})
        self.size += sum(map(len, new))
        self.learn(new)
        return [(len(words), sum(map(self.__getitem__, words))) for words in split]

    def learn(self, words: list[str]) -> None:
        """Walk the trie of sorted ``words``; the stacks hold the path to the current node."""
        scores, longest, last = self.scores, self.longest, ""
        best, tokens = [0.0], [0]
        for word in words:
            path = WORD_START + word
            shared = len(commonprefix((last, path)))
            del best[shared + 1:], tokens[shared + 1:]
            for end in range(shared + 1, len(path) + 1):
                size = len(path[end - 1].encode("utf-8", "surrogatepass"))
                top, count = best[end - 1] + size * self.byte_score, tokens[end - 1] + size
                for start in range(max(0, end - longest), end):
                    score = scores.get(path[start:end])
                    if score is not None and best[start] + score > top:
                        top, count = best[start] + score, tokens[start] + 1
                best.append(top)
                tokens.append(count)
            self[word] = tokens[-1]
            last = path


def word_counts(path: str) -> WordCounts:
    """The worker's counter for a vocabulary file, built once per process."""
    return held(f"word counts {path}", lambda: WordCounts(piece_scores(path)))


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Struct of n_words and n_tokens of ``text``; null and empty text have none of either."""
    result = pa.struct([("n_words", pa.int64()), ("n_tokens", pa.int64())])

    @F.arrow_udf("struct<n_words: bigint, n_tokens: bigint>")
    def counts(texts: pa.Array) -> pa.Array:
        found = word_counts(vocabulary).count([t or "" for t in texts.to_pylist()])
        return pa.array([{"n_words": words, "n_tokens": tokens} for words, tokens in found], result)

    return counts(text.cast("string"))
