"""Document quality by weak supervision.

Simple rules on a document's counts each vote good or bad, or abstain. No single
rule decides. Expectation-maximisation over the votes of the whole corpus
estimates how accurate each rule's votes are, without labels, and a document is kept by
its posterior probability of being good.

Documents with the same votes are alike to the model, so it is fitted on the
number of documents of each combination of votes: at most three to the power of
the number of rules, however large the corpus is.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"


class Rule(NamedTuple):
    """Votes good or bad where its condition holds, and abstains elsewhere."""

    name: str
    good: str
    bad: str


RULES = [
    Rule("length", "n_words >= 80", "n_words < 50"),
    Rule("word_length", "word_chars between 3 * n_words and 9 * n_words",
         "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule("symbols", "100 * n_symbols <= 2 * n_words", "10 * n_symbols > n_words"),
    Rule("marks", "4 * n_marks <= n_words", "10 * n_marks > 4 * n_words"),
    Rule("lines", "10 * n_dup_lines <= n_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule("repetition", "10 * n_repeat_words <= n_words", "10 * n_repeat_words > 3 * n_words"),
    Rule("capitals", "10 * n_capitals <= word_chars", "10 * n_capitals > 3 * word_chars"),
    Rule("sentences", "100 * n_stops >= 3 * n_words", "100 * n_stops < n_words"),
]


class VoteModel(NamedTuple):
    """Share of good documents, and for each rule the shares of its votes (bad, none, good).

    A rule's accuracy differs between good and bad documents: most rules pass many
    bad documents, but hardly ever vote against a good one.
    """

    prior: float
    on_good: dict[str, tuple[float, ...]]
    on_bad: dict[str, tuple[float, ...]]

    def weight(self, rule: str, vote: int) -> float:
        """What a vote adds to the log odds of being good."""
        return math.log(self.on_good[rule][vote + 1] / self.on_bad[rule][vote + 1])

    def posterior(self, votes: dict[str, int]) -> float:
        logit = log_odds(self.prior) + sum(self.weight(rule, vote) for rule, vote in votes.items())
        return 1 / (1 + math.exp(-logit))


# Where the estimation starts, and what it keeps to where a vote is too rare to tell.
START_ON_GOOD, START_ON_BAD = (0.01, 0.09, 0.9), (0.3, 0.1, 0.6)


def log_odds(share: float) -> float:
    return math.log(share / (1 - share))


def with_counts(docs: DataFrame, columns: list[str], text: str = "text") -> DataFrame:
    """``columns`` of every row with the counts that the rules look at; null text counts as empty."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    found = docs.select(F.struct(*columns).alias("given"), body.alias("body"))
    found = found.select("*", F.filter(F.split("body", WHITE_SPACE), lambda w: w != "").alias("words"),
                         F.filter(F.split("body", "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))
                                  ).alias("lines"))
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    found = found.withColumn("hashes", hashes)
    # A hash for each window of three words.
    starts = F.slice("hashes", F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))
    found = found.withColumn("windows", F.transform(
        starts, lambda h, i: F.xxhash64(h, F.get("hashes", i + 1), F.get("hashes", i + 2))))
    return found.select(
        "given", F.size("words").cast("long").alias("n_words"),
        F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w)).alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0))
        .otherwise(_repeated_words(F.col("windows"))).cast("long").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("body", F.lit(r"[^\p{L}\x20\x09-\x0D]+")).cast("long").alias("n_marks"),
        F.regexp_count("body", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("body", F.lit("[.!?]")).cast("long").alias("n_stops"))


def _repeated_words(windows: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    Sorting brings equal windows together. Each repeated window then adds the words
    up to the next one's start, three at most.
    """
    ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def positions(sorted_windows: Column) -> Column:
        def repeated(w: Column, k: Column) -> Column:
            same = (w["h"] == F.get(sorted_windows, k - 1)["h"], w["h"] == F.get(sorted_windows, k + 1)["h"])
            return F.when(F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False)), w["i"])

        return F.array_sort(F.filter(F.transform(sorted_windows, repeated), lambda i: i.isNotNull()))

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.coalesce(F.least(F.get(starts, k + 1) - s, F.lit(3)), F.lit(3)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # A one-element array binds each intermediate array, so that it is computed once.
    found = F.transform(F.array(ordered), positions)
    return F.get(F.transform(found, covered), F.lit(0))


def votes(rules: list[Rule]) -> list[Column]:
    """1 for good, -1 for bad, 0 for abstaining, in a column for each rule."""
    return [F.when(F.expr(r.bad), -1).when(F.expr(r.good), 1).otherwise(0).alias(r.name) for r in rules]


def fit(counted: DataFrame, rules: list[Rule], rounds: int = 50) -> VoteModel:
    """Estimate from the votes of all documents how far each rule's votes can be trusted.

    A vote against a document never counts for it, which tells good from bad.
    """
    names = [r.name for r in rules]
    patterns = [({name: row[name] for name in names}, row["n"]) for row in  # at most 3 ** len(rules) rows
                counted.select(*votes(rules)).groupBy(*names).agg(F.count("*").alias("n")).collect()]
    total = sum(n for _, n in patterns)
    model = VoteModel(0.9, dict.fromkeys(names, START_ON_GOOD), dict.fromkeys(names, START_ON_BAD))
    for _ in range(rounds if total else 0):
        good = [(pattern, n * model.posterior(pattern)) for pattern, n in patterns]
        bad = [(pattern, n - g) for (pattern, n), (_, g) in zip(patterns, good)]
        on_good = {name: _shares(name, good, START_ON_GOOD) for name in names}
        on_bad = {name: _shares(name, bad, START_ON_BAD) for name in names}
        for name in names:
            if on_bad[name][0] < on_good[name][0]:
                on_bad[name] = on_good[name]
        model = VoteModel(min(0.99, max(0.5, sum(g for _, g in good) / total)), on_good, on_bad)
    return model


def _shares(rule: str, weighted: list[tuple[dict[str, int], float]], start: tuple[float, ...]) -> tuple[float, ...]:
    """Shares of a rule's votes, where ``start`` weighs as much as ten documents."""
    cast = [10 * share for share in start]
    for pattern, weight in weighted:
        cast[pattern[rule] + 1] += weight
    return tuple(n / sum(cast) for n in cast)


def quality(model: VoteModel, rules: list[Rule]) -> Column:
    """Posterior probability that a document is good, from its counts."""
    logit = F.lit(log_odds(model.prior))
    for vote, rule in zip(votes(rules), rules):
        weights = F.array(*[F.lit(model.weight(rule.name, v)) for v in (-1, 0, 1)])
        logit = logit + F.get(weights, vote + 1)
    return 1 / (1 + F.exp(-logit))


def assess(docs: DataFrame, columns: list[str], rules: list[Rule] = RULES, text: str = "text",
           hopeless: str = "false") -> DataFrame:
    """``columns`` of every row with its counts and ``quality``, the probability of being good.

    Documents that meet the condition ``hopeless`` get their quality like all others,
    but the model doesn't learn from them: it would only learn to find them again.
    """
    prepare(docs)
    counted = staged(with_counts(docs, columns, text), "quality-counts")
    model = fit(counted.where(~F.expr(hopeless)), rules)
    return counted.withColumn("quality", quality(model, rules)).select("given.*", *counted.columns[1:], "quality")
