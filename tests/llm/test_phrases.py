"""Collocations against counts of every phrase, and passages against a walk along the edges."""

import random
import re
from collections import Counter, defaultdict

import pytest

from creditflow.llm import phrases, queries


def _plain(rows, top, min_count):
    """The same report from counts of all phrases of one to four words."""
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + size] for p, longer in candidates.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * longer >= 80 * candidates[p[i:i + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found += [(lang, rank, p.decode(), -a, l, r, totals[lang], -score)
                  for rank, (score, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts over few words, with shared passages, odd separators and repeated rows."""
    rng = random.Random(5)
    words = [*"abcdefgh", "É", "é", "x\x00y", "ü-1", "\xa0"]
    passage = "this passage of many words is found in a great number of texts and never changes"
    made = []
    for i in range(120):
        parts = [rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n", "\x0b"]) for _ in range(200)]
        made.append(("".join(parts).upper() if i % 9 == 0 else "".join(parts) + passage, rng.choice(["en", "fr", "und", None])))
    return made + [(None, "en"), ("", None), ("a", "de"), ("..", "de"), ("a b " * 20_000, "long"), made[0], made[0]]


def test_report_equals_counts_of_all_phrases(spark, rows, tmp_path):
    # "n", "rank" and "gram" clash with names that the operator uses itself.
    docs = spark.createDataFrame([(t, lang, 1, 2, "x") for t, lang in rows], "text string, lang string, n int, rank int, gram string")
    found = phrases.collocations(docs, top=50, min_count=30).drop("passage")
    assert sorted(map(tuple, found.collect())) == _plain(rows, 50, 30)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(map(tuple, queries.document_phrases(spark, str(tmp_path)).drop("passage").collect())) == _plain(rows, 2000, 30)


def test_a_full_bitmap_changes_no_count(spark, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BITMAP_BITS", 6)
    docs = spark.createDataFrame(rows[:60], "text string, lang string")
    assert sorted(map(tuple, phrases.collocations(docs, 30, 10).drop("passage").collect())) == _plain(rows[:60], 30, 10)


def test_edges_end_before_rare_runs(spark):
    # Every pair is frequent, but of the longer runs only those of "p q r s".
    texts = [f"{x} b {y}" for x in "acd" for y in "xyz"] * 2 + ["p q r s"] * 6 + ["p q", "", None]
    docs = spark.createDataFrame([("en", None if t is None else t.encode()) for t in texts], "lang string, text binary")
    found = {r["gram"]: r["n"] for r in phrases.weighted_edges(docs, min_count=6, longest=4).collect()}
    assert found == {"a b": 6, "c b": 6, "d b": 6, "b x": 6, "b y": 6, "b z": 6, "x": 6, "y": 6, "z": 6,
                     "p q r s": 6, "q r s": 6, "r s": 6, "s": 6, "p q": 1, "q": 1}


@pytest.mark.parametrize("longest", [2, 3])
def test_shorter_phrases(spark, rows, longest):
    docs = spark.createDataFrame(rows[:60], "text string, lang string")
    found = phrases.collocations(docs, 10_000, 10, longest=longest, contained_percent=101).select("lang", "phrase", "a")
    longer = phrases.collocations(docs, 10_000, 10, contained_percent=101).select("lang", "phrase", "a")
    assert sorted(map(tuple, found.collect())) == sorted(r for r in map(tuple, longer.collect()) if len(r[1].split(" ")) <= longest)


def test_passages_and_rings(spark):
    edges = {"p q r s": "p q r s t u v", "q r s t": "p q r s t u v", "r s t u": "p q r s t u v", "s t u v": "p q r s t u v",
             "t u v w": "t u v w", "t u v x": "t u v x", "1 2 3 1": None, "2 3 1 2": None, "3 1 2 3": None}
    table = spark.createDataFrame([("en", edge) for edge in edges], "lang string, phrase string")
    found = {r["phrase"]: r["passage"] for r in phrases.fixed_passages(table).collect()}
    assert found == {edge: passage for edge, passage in edges.items() if passage}
    assert phrases.fixed_passages(table.limit(0)).count() == 0


def test_no_documents(spark):
    assert phrases.collocations(spark.createDataFrame([], "text string, lang string"), 10, 2).count() == 0
