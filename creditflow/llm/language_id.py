"""Language identification with labelled spans for mixed text.

Every word gets a score for each language from its letter trigrams. The word's
script narrows the candidates first: languages that aren't written in it can't
win the word. A Viterbi pass over the word scores, with a penalty for each change
of language, then labels spans; the document's language is the one whose spans
hold the most letters.

The model is learned from labelled rows with Spark. ``rows_per_language`` bounds
the expected number of documents it reads for each language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import held, prepare

UNDETERMINED = "und"
# First and last code point of scripts; letters outside all of them count as "Other".
SCRIPT_RANGES = [
    ("Latin", 0x0041, 0x024F), ("Greek", 0x0370, 0x03FF), ("Cyrillic", 0x0400, 0x052F),
    ("Armenian", 0x0530, 0x058F), ("Hebrew", 0x0590, 0x05FF), ("Arabic", 0x0600, 0x077F),
    ("Devanagari", 0x0900, 0x097F), ("Bengali", 0x0980, 0x09FF), ("Tamil", 0x0B80, 0x0BFF),
    ("Thai", 0x0E00, 0x0E7F), ("Georgian", 0x10A0, 0x10FF), ("Latin", 0x1E00, 0x1EFF),
    ("Greek", 0x1F00, 0x1FFF), ("Kana", 0x3040, 0x30FF), ("Han", 0x3400, 0x9FFF),
    ("Hangul", 0xAC00, 0xD7AF),
]
# A language is written in a script that holds at least this share of its letters.
SCRIPT_SHARE = 0.01
# Score of a word for a language that isn't written in the word's script.
OUT_OF_SCRIPT = -50.0
# Words whose scores a worker remembers.
REMEMBERED_WORDS = 250_000

# Their total length, which matters where text has few spaces.
REMEMBERED_LETTERS = 8_000_000


def script_of(letter: str) -> str:
    return next((name for name, first, last in SCRIPT_RANGES if first <= ord(letter) <= last), "Other")


def trigrams(word: str) -> list[str]:
    """Trigrams of a word's lower-case letters between boundary marks; just the marks without a letter."""
    letters = f"<{''.join(filter(str.isalpha, word.lower()))}>"
    return [letters[i:i + 3] for i in range(max(1, len(letters) - 2))]


class LanguageModel(NamedTuple):
    """What training learns; small enough to travel with a task."""

    languages: list[str]
    gram_scores: dict[str, tuple[float, ...]]  # log probabilities, one for each language
    unseen: tuple[float, ...]
    scripts: dict[str, tuple[bool, ...]]  # script: whether each language is written in it
    version: str


def train(labelled: DataFrame, text: str = "text", lang: str = "lang",
          rows_per_language: int = 500, smoothing: float = 0.5) -> LanguageModel:
    """Learn trigram probabilities and scripts from rows whose ``lang`` is not null."""
    prepare(labelled)
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    sizes = {r[0]: r[1] for r in rows.groupBy(lang).count().collect()}  # a row per language
    if not sizes:
        return LanguageModel([], {}, (), {}, "untrained")
    # Each text draws a number below 2**20; its language's share is taken, and each copied text once.
    share = F.create_map(*[F.lit(x) for name, n in sizes.items()
                           for x in (name, int(min(1.0, rows_per_language / n) * 2**20))])
    draw = F.pmod(F.xxhash64(F.col(text)), F.lit(2**20))
    sample = rows.where(draw < share[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text")).distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, found = defaultdict(Counter), Counter()
            for name, body in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                words[name].update(body.split())
            for name, counts in words.items():
                for word, n in counts.items():
                    for gram in trigrams(word):
                        found[name, gram] += n
            yield pa.RecordBatch.from_pylist(
                [{"lang": name, "gram": gram, "n": n} for (name, gram), n in found.items()],
                pa.schema([("lang", pa.string()), ("gram", pa.string()), ("n", pa.int64())]))

    counted = (sample.mapInArrow(count, "lang string, gram string, n bigint")
               .groupBy("lang", "gram").agg(F.sum("n").alias("n")).collect())  # trigrams of a bounded sample
    return _model(sorted(sizes), [(r["lang"], r["gram"], r["n"]) for r in counted], smoothing)


def _model(languages: list[str], counted: list[tuple[str, str, int]], smoothing: float) -> LanguageModel:
    place = {name: i for i, name in enumerate(languages)}
    grams: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    scripts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(languages)))
    for name, gram, n in counted:
        grams[gram][place[name]] += n
        if gram[1:2].isalpha():  # the middle letter of its trigram, so each letter counts once
            scripts[script_of(gram[1])][place[name]] += n
    totals = np.sum(list(grams.values()), axis=0) if grams else np.zeros(len(languages))
    totals = totals + smoothing * (len(grams) + 1)
    letters = np.maximum(1, np.sum(list(scripts.values()), axis=0)) if scripts else np.ones(len(languages))
    return LanguageModel(
        languages,
        {gram: tuple(np.log((n + smoothing) / totals)) for gram, n in grams.items()},
        tuple(np.log(smoothing / totals)),
        {name: tuple((n / letters >= SCRIPT_SHARE).tolist()) for name, n in scripts.items()},
        f"{hash((tuple(languages), smoothing, tuple(sorted(counted))))}")


class WordScorer(dict):
    """Row numbers of words in ``scores`` (a column per language) and ``letters``."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.grams = {gram: i for i, gram in enumerate(model.gram_scores, 1)}
        self.gram_scores = np.array([model.unseen, *model.gram_scores.values()])
        # A row for each script, and a first one for scripts that no language is written in.
        self.scripts = {name: i for i, name in enumerate(model.scripts, 1)}
        self.written_in = np.array([[False] * len(model.languages), *model.scripts.values()])
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.size = 0
        self.scores = np.zeros((0, len(self.model.languages)))
        self.letters = np.zeros(0)

    def learn(self, words: list[str]) -> None:
        """Score new ``words`` together."""
        self.update(zip(words, range(len(self), len(self) + len(words))))
        grams = [trigrams(word) for word in words]
        counts = np.fromiter(map(len, grams), np.int64, len(words))
        ids = np.fromiter(map(self.grams.get, chain.from_iterable(grams), repeat(0)), np.int64)
        scores = np.add.reduceat(self.gram_scores[ids], np.cumsum(counts) - counts)
        written = self.written_in[[self.scripts.get(_script(word), 0) for word in words]]
        known = written.any(axis=1)
        top = np.max(scores, axis=1, where=written, initial=-np.inf)
        top[~known] = 0
        scores = np.where(written, scores - top[:, None], OUT_OF_SCRIPT)
        has_letters = np.fromiter((len(g[0]) == 3 for g in grams), bool, len(words))
        scores[~(known & has_letters)] = 0
        self.scores = np.concatenate([self.scores, scores])
        self.letters = np.concatenate([self.letters, np.where(has_letters, counts, 0)])


def _script(word: str) -> str:
    return "Latin" if word.isascii() else script_of(next(filter(str.isalpha, word), " "))


def label_words(scores: np.ndarray, penalty: float) -> np.ndarray:
    """The language of each word on the best path, where each change costs ``penalty``."""
    top = int(scores.sum(axis=0).argmax())
    # No stretch gains half a penalty over the best single language: no change can pay.
    lead = np.cumsum(scores - scores[:, [top]], axis=0)
    lowest = np.minimum(0, np.minimum.accumulate(lead, axis=0))
    if (lead - lowest).max() <= penalty / 2:
        return np.full(len(scores), top)
    best = [0.0] * scores.shape[1]
    came_from = []
    for row in scores.tolist():
        leader = max(range(len(best)), key=best.__getitem__)
        entered = best[leader] - penalty
        came_from.append([leader if entered > b else i for i, b in enumerate(best)])
        best = [max(entered, b) + s for b, s in zip(best, row)]
    path = [max(range(len(best)), key=best.__getitem__)]
    for step in reversed(came_from[1:]):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def identify_text(words: list[str], scorer: WordScorer, penalty: float) -> dict:
    """Language, score and spans (first word, word after the last, language) of a text's words."""
    if not scorer.model.languages:
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    rows = np.fromiter(map(scorer.__getitem__, words), np.int64, len(words))
    letters = scorer.letters[rows]
    if not letters.any():
        return {"lang": UNDETERMINED, "score": 0.0, "spans": []}
    labels = label_words(scorer.scores[rows], penalty)
    cuts = [0, *(np.flatnonzero(np.diff(labels)) + 1).tolist(), len(labels)]
    held = np.bincount(labels, letters, len(scorer.model.languages))
    winner = int(held.argmax())
    return {"lang": scorer.model.languages[winner], "score": float(held[winner] / held.sum()),
            "spans": [{"first": a, "end": b, "lang": scorer.model.languages[labels[a]]}
                      for a, b in zip(cuts, cuts[1:])]}


def identify(text: Column, model: LanguageModel, penalty: float = 25.0) -> Column:
    """Struct of ``lang``, ``score`` (share of letters in that language's spans) and ``spans``.

    Null text and text without a letter give ``und`` with score 0 and no spans. Text
    in a script that no language was learned in gets the first language.
    """
    span = pa.struct([("first", pa.int64()), ("end", pa.int64()), ("lang", pa.string())])
    result = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(span))])

    @F.arrow_udf("struct<lang: string, score: double, spans: array<struct<first: bigint, end: bigint, lang: string>>>")
    def languages(texts: pa.Array) -> pa.Array:
        scorer = held(f"word scores {model.version}", lambda: WordScorer(model))
        split = [(text or "").split() for text in texts.to_pylist()]
        if len(scorer) > REMEMBERED_WORDS or scorer.size > REMEMBERED_LETTERS:
            scorer.reset()
        new = list({word for words in split for word in words if word not in scorer})
        scorer.size += sum(map(len, new))
        if new and model.languages:
            scorer.learn(new)
        return pa.array([identify_text(words, scorer, penalty) for words in split], result)

    return languages(text.cast("string"))
