"""The document operators against brute force on small rows, odd ones included."""

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from creditflow.llm import (byte_bpe, components, exact_dedup, language_id, ngram_join, packing, quality, queries,
                            secret_scan, sharding, token_counts, url_rules)

WORDS = "the of and to in is that for on was with as by this are from rent ship able tion".split()
# "file" and "size" clash with names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, file string, size int"


def _text(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, blanks, exact and near copies, repeated rows, a long text."""
    rng = random.Random(4)
    texts = [None, "", " \n\t", "one", "one two", "ONE  two", _text(rng, 20_000)]
    for _ in range(25):
        words = _text(rng, 90).split()
        near = words.copy()
        near[40] = "changed"
        texts += [" ".join(words), "\n".join(words), " ".join(near)]
    found = [(i, text, "en", "f", 1) for i, text in enumerate(texts)]
    return found + [found[10], found[10], (None, texts[10], None, None, None), (None, "no id here", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")].append((-len(row[1] or ""), row[0] is None, row[0] or 0))
    return groups


@pytest.mark.parametrize("digest", [exact_dedup.sha256, lambda text: (F.length(text) % 3).cast("string")],
                         ids=["sha256", "colliding"])
def test_exact_duplicates(docs, rows, digest):
    found = exact_dedup.find_duplicates(docs, digest=digest).collect()
    groups = _groups(rows)
    assert len(found) == len(rows) and sum(r["kept"] for r in found) == len(groups)
    wanted = Counter((row[0], len(groups[key]), min(groups[key])[2])
                     for row in rows for key in [re.sub(r"[\x20\x09-\x0D]", "", row[1] or "")])
    assert Counter((r["doc_id"], r["group_size"], r["keep_id"] or 0) for r in found) == wanted


def test_dropping_duplicates_keeps_columns(docs, rows, nothing):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(_groups(rows))
    assert exact_dedup.drop_duplicates(nothing).count() == 0


def _similar(rows, n, percent):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (row[1] or "").lower())
        sets.append({tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    names = defaultdict(list)
    for i, row in enumerate(rows):
        names[root[i]].append(row[0])
    smallest = {r: min((x for x in ids if x is not None), default=None) for r, ids in names.items()}
    return Counter((row[0], len(sets[i]), smallest[root[i]] if sets[i] else row[0]) for i, row in enumerate(rows))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_similar_documents(docs, rows, words, percent):
    found = ngram_join.find_similar(docs, words, percent)
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found.collect()) == \
        _similar(rows, words, percent)


def test_one_of_each_similar_group_stays(docs, rows, nothing):
    kept = ngram_join.keep_one_of_each(docs)
    components_left = {c for _, n, c in _similar(rows, 5, 80) if n}
    without_words = sum(not (row[1] or "").strip() for row in rows)
    assert kept.columns == docs.columns and kept.count() == len(components_left) + without_words
    assert ngram_join.keep_one_of_each(nothing).count() == 0


def test_components_of_random_links(spark):
    rng = random.Random(1)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)] + [(i, i + 1) for i in range(500, 560)]
    root = list(range(600))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, r) for i, r in enumerate(root) if i != r}


def test_shards_are_contiguous_and_even(docs, rows, nothing):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    found = sharding.assign_shards(docs, size, 3, [F.col("doc_id")]).collect()
    assert len(found) == len(rows)
    slots, sizes = defaultdict(list), Counter()
    for r in found:
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    largest = max(r["size"] for r in found)
    assert all(abs(s - sum(sizes.values()) / 3) <= largest for s in sizes.values())
    assert sharding.assign_shards(nothing, size, 3, [F.col("doc_id")]).count() == 0


def _best_fit_one_by_one(lengths, capacity):
    left = []
    for length in sorted(lengths, reverse=True):
        fitting = [i for i, room in enumerate(left) if room >= length]
        if fitting:
            left[min(fitting, key=left.__getitem__)] -= length
        else:
            left.append(capacity - length)
    return sorted(left)


@pytest.mark.parametrize("seed", range(8))
def test_packing_runs_equal_packing_one_by_one(seed):
    rng = random.Random(seed)
    capacity = rng.choice([7, 64, 100])
    lengths = [rng.randint(1, capacity) for _ in range(rng.choice([5, 300]))] + [capacity // 3] * 40
    used = defaultdict(list)
    for run in packing.best_fit_decreasing(Counter(lengths), capacity):
        for k in range(run.pieces):
            at = run.offset + k % run.per_sequence * run.length
            used[run.sequence + k // run.per_sequence].append((at, run.length))
    for parts in used.values():
        ends = [0, *(at + length for at, length in sorted(parts))]
        assert [at for at, _ in sorted(parts)] == ends[:-1]
    assert sorted(capacity - sum(n for _, n in parts) for parts in used.values()) == _best_fit_one_by_one(lengths, capacity)


def test_packed_documents(docs, rows, nothing):
    from tokenizers import Tokenizer

    path = os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path, 2048).collect()
    lengths = sum(len(tokenizer.encode(row[1] or "", add_special_tokens=False).ids) + 1 for row in rows)
    assert sum(r["length"] for r in found) == lengths and max(r["length"] for r in found) == 2048
    ends = defaultdict(int)
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends[r["sequence_id"]]
        ends[r["sequence_id"]] += r["length"]
    assert max(ends.values()) <= 2048
    assert packing.pack_documents(nothing, path, 2048).count() == 0


def test_pipeline_packs_the_tokens_themselves(spark, docs, rows):
    import corpus_pipeline
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    texts = defaultdict(bytes)
    for r in sorted(corpus_pipeline.packed(spark, docs, "").collect(), key=lambda r: r["start"]):
        assert len(r["ids"]) == 4 * r["length"]
        texts[r["doc_id"]] += r["ids"]
    once = {doc: text for doc, text, *_ in rows if sum(row[0] == doc for row in rows) == 1}
    assert once
    for doc, text in once.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(texts[doc], "<u4").tolist() == [*ids, 0]


# Made-up texts that tokenisers treat differently from ordinary prose.
ODD_TEXTS = ["", "  ", "a" * 3000, " " * 500, "\x1c\x1d x\x85y\xa0z", "ΑΣ ας İ", "日本語テキスト", "é ́x", "<|endoftext|> <|ENDOFTEXT|>.",
             "don't. we'll, I'M..", "abab" * 400, "🙂👩‍👧", "Ünter ÜBER über."]


def test_tokens_equal_those_of_the_libraries():
    import tiktoken
    from tokenizers import Tokenizer, models

    folder = os.environ["TOKENIZER_DIR"]
    rng = random.Random(3)
    texts = ODD_TEXTS + ["".join(rng.choice("abcdeé <|>'.,ΣİẞK\n\t\x1c日1２ſst") for _ in range(60)) for _ in range(500)]
    coder = byte_bpe.ByteEncoder(folder + "/byte_bpe_50k.tiktoken")
    other = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    words = packing.WordIds(folder + "/word_bpe_49k.json")
    for text, ids in zip(texts, words.encode([text.encode() for text in texts])):
        assert np.frombuffer(coder.encode(text), "<u4").tolist() == other.encode_ordinary(text)
        assert coder.decode(coder.encode(text)) == text.encode()
        assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids
    scores = token_counts.piece_scores(folder + "/piece_bpe_32k.model")
    unigram = Tokenizer(models.Unigram([("<unk>", -1000.0), *scores.items()], 0, False))
    known = [word + rng.choice(WORDS) for word in WORDS for _ in range(20)]
    counts = token_counts.WordCounts(scores)
    for word, (n_words, n_tokens) in zip(known, counts.count(known)):
        assert (n_words, n_tokens) == (1, len(unigram.encode(token_counts.WORD_START + word).ids))


def test_new_words_need_only_the_merges():
    words = packing.WordIds(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    text = "It's (nearly) 2024, don't SHOUT: Über-all? _x_ naïve, «a»"  # made up for this test
    plain = text.replace("Über-all", "Überall").replace(" «a»", "")
    ids, = words.encode([plain.encode()])
    assert "tokenizer" not in vars(words)  # the library's slower way is loaded at its first use
    assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(plain, add_special_tokens=False).ids
    ids, = words.encode([text.encode()])
    assert np.frombuffer(ids, "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_repeated_words_are_looked_up_once():
    class Counted(packing.WordIds):
        looked_up = 0

        def __getitem__(self, word):
            self.looked_up += 1
            return super().__getitem__(word)

    words = Counted(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    # Made-up texts with all kinds of white space and bytes that are no UTF-8.
    texts = [b"", b" ", b"one two\tone\ntwo\x0bone\x0ctwo\r\none " * 50, b" two\x1cone \xff\xfe x\x00y", b"\xc2\xa0one\xc2\x85 \xe3\x80\x80two"]
    found = words.encode(texts)
    assert words.looked_up <= 1 + len({word for text in texts for word in text.split()})  # and nothing between two spaces
    assert found == [b"".join(words[word] for word in text.split()) for text in texts]
    assert words.encode([]) == []


def test_languages_and_spans(spark):
    rng = random.Random(5)
    # Two made-up languages and one in another script.
    sounds = {"xa": ["thin", "wher", "ing"], "xb": ["éau", "qui", "oux"], "xc": ["при", "вет", "как"]}
    def prose(lang, n):
        return " ".join("".join(rng.choices(sounds[lang], k=2)) for _ in range(n))
    labelled = spark.createDataFrame([(prose(lang, 40), lang) for lang in sounds for _ in range(20)] + [(None, "xa"), ("a", None)],
                                     "text string, lang string")
    model = language_id.train(labelled)
    asked = [prose("xa", 30), prose("xb", 30), prose("xc", 5), prose("xa", 20) + " " + prose("xb", 30), None, "", "12 !?"]
    found = [r["f"] for r in spark.createDataFrame(list(enumerate(asked)), "i int, text string").orderBy("i")
             .select(language_id.identify(F.col("text"), model).alias("f")).collect()]
    assert [f["lang"] for f in found] == ["xa", "xb", "xc", "xb", "und", "und", "und"]
    assert [tuple(s) for s in found[3]["spans"]] == [(0, 20, "xa"), (20, 50, "xb")]
    assert all(0 <= f["score"] <= 1 for f in found)
    untrained = language_id.train(labelled.limit(0))
    assert spark.range(1).select(language_id.identify(F.lit("text"), untrained)["lang"]).first()[0] == "und"


def test_unlabelled_documents_stay_in_the_pipeline(spark):
    texts = ["plain words", "при вет", "日本", "12 !?", "", None]
    docs = spark.createDataFrame([(text, None) for text in texts], "text string, lang string")
    for unlabelled in (docs, docs.drop("lang")):
        kept = corpus_pipeline.identified(spark, unlabelled, "")
        assert kept.columns == unlabelled.columns and {r["text"] for r in kept.collect()} == set(texts[:3])


def test_best_path_equals_trying_all_paths():
    from itertools import product

    rng = np.random.default_rng(2)
    for _ in range(60):
        scores = -rng.integers(0, 9, (6, 3)).astype(float)
        def value(path):
            return sum(scores[i, l] for i, l in enumerate(path)) - 4 * sum(a != b for a, b in zip(path, path[1:]))
        assert value(language_id.label_words(scores, 4.0)) == max(map(value, product(range(3), repeat=6)))


def test_secrets_and_redaction(spark, nothing):
    # Made-up credentials.
    key, weak = "AKIA" + "Q7" * 8, "zk39fjq02mxnb81hdy"
    texts = [f"é {key} then {weak} end", f"only {weak} here", f"{key} {'far ' * 80} {weak}", 'Token = "abc" secret: abcdefgh',
             "secret:token:abcdefgh", "ab" * 12 + " " + "ab" * 11, None, ""]
    docs = spark.createDataFrame([(i, t, None, "f", 1) for i, t in enumerate(texts)], SCHEMA)
    names = [part.kind for part in secret_scan.PARTS]
    found = {r["doc_id"]: [(names[s["kind"]], s["start"], s["end"]) for s in r["spans"]]
             for r in secret_scan.find_secrets(docs, ["doc_id"]).collect()}
    assert found == {0: [("access", 2, 22), ("linked", 28, 46)], 1: [], 2: [("access", 0, 20)], 3: [("assign", 14, 30)],
                     4: [], 5: [("hex", 0, 24)], 6: [], 7: []}
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs).collect()}
    assert clean[0] == "é [SECRET] then [SECRET] end" and clean[1] == texts[1] and clean[6] is None
    assert secret_scan.redact(nothing).count() == 0


def test_long_words_need_a_partner_beside_them(spark):
    # Made-up credentials and addresses.
    weak, path = "zk39fjq02mxnb81hdy", "/articles/2024/spark-guide"
    texts = {f"See https://en.example.org{path} for more.": [], f"user: {weak} is here": [],
             f"https://en.example.org {weak}": [weak], f"{weak} user=ann": [weak],
             f"https://en.example.org{path} user=ann": [],
             f"Read https://en.example.org{path} and https://en.example.org/articles/2023/delta-guide-2 at 10.0.0.1 today.": [],
             "The covid-19-vaccination-report-2021 is at https://en.example.org": [],
             f"user=ann {'far ' * 60} https://en.example.org/{weak}": []}
    docs = spark.createDataFrame([(text,) for text in texts], "text string")
    linked = [part.kind for part in secret_scan.PARTS].index("linked")
    found = {r["text"]: [r["text"][s["start"]:s["end"]] for s in r["spans"] if s["kind"] == linked]
             for r in secret_scan.find_secrets(docs, ["text"]).collect()}
    assert found == texts
    assert {r["text"] for r in secret_scan.redact(docs).collect()} >= {text for text, spans in texts.items() if not spans}


def test_secrets_inside_urls(spark):
    # Made-up credentials and addresses.
    texts = {"https://ann:pa55-word@db.example.org/a": "https://ann:[SECRET]@db.example.org/a",
             "https://example.org/a?page=2&sig=kfjw83nfls02mfnq": "https://example.org/a?page=2&sig=[SECRET]",
             "https://example.org/a?page=long-article-name-2024": "https://example.org/a?page=long-article-name-2024"}
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "n int, text string")
    assert {r["n"]: r["text"] for r in secret_scan.redact(docs).collect()} == dict(enumerate(texts.values()))


def test_hints_miss_no_part(spark):
    # Made-up pieces of credentials and addresses.
    pieces = ["password", "PassWd", "Secret", "token", "api_key", "APIKEY", "AKIA", "Q7" * 8, "ab" * 12, "0f" * 12, "https://", "http://", "ann",
              ":", "@", "?", "&", "sig=", "Access_Key=", "zk39fjq02mxnb81hdy", "user", "UserName", "login", "clientid", "client_id", "=", " ",
              '"', "'", "10.0.0.1", "255.", "7", ".", "/", "-", "é", "\n", "x"]
    rng = random.Random(9)
    texts = spark.createDataFrame([("".join(rng.choices(pieces, k=12)),) for _ in range(20_000)], "text string")
    for part in secret_scan.PARTS:
        found = texts.where(F.col("text").rlike(part.pattern))
        assert found.count() > 20 and found.where(~F.col("text").rlike(part.hint)).count() == 0, part.kind


def test_only_texts_with_a_part_are_taken_apart(spark, monkeypatch):
    plans, staged = {}, secret_scan.staged

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return staged(df, name)

    monkeypatch.setattr(secret_scan, "staged", noted)
    docs = spark.createDataFrame([(1, "bb a bbb " * 50), (2, "a"), (3, None), (None, "b"), (None, "b")], "n int, text string")
    parts = [secret_scan.Part("long", "(a?) ?b+", "secret", group=1), secret_scan.Part("other", "c", "secret")]
    found = secret_scan.find_secrets(docs, ["n"], parts=parts).collect()
    assert sorted((r["n"] or 0, [(s["start"], s["end"]) for s in r["spans"]]) for r in found) == [
        (0, []), (0, []), (1, [(at + 3, at + 8) for at in range(0, 450, 9)]), (2, []), (3, [])]
    filters = [line for line in plans["secret-parts"].splitlines() if re.match("[ :+-]*Filter", line)]
    assert filters and not [line for line in filters if "regexp_extract_all" in line]


def test_rows_split_out_of_a_file_keep_their_texts(spark, tmp_path):
    spark.createDataFrame([("a,b,c",), ("a,d,e",)], "parts string").write.parquet(f"{tmp_path}/parts")
    split = spark.read.parquet(f"{tmp_path}/parts").select(F.explode(F.split("parts", ",")).alias("text")).withColumn("doc_id", F.lit(1))
    assert sorted(r["text"] for r in exact_dedup.drop_duplicates(split).collect()) == ["a", "b", "c", "d", "e"]


def test_quality_counts_and_votes(spark, docs, rows, nothing):
    found = quality.assess(docs, ["doc_id"]).collect()
    wanted = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row[1] or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (row[1] or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
        wanted.append((row[0], len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)))
    assert Counter((r["doc_id"], r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) for r in found) == \
        Counter(wanted)
    assert all(0 <= r["quality"] <= 1 for r in found)
    assert quality.assess(nothing, ["doc_id"]).count() == 0


def test_votes_tell_littered_from_clean_documents(spark):
    rng = random.Random(6)
    clean = [". ".join(_text(rng, 12) for _ in range(10)) for _ in range(90)]
    littered = [" ".join(word + "###" for word in _text(rng, 100).split()) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(clean + littered)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.assess(docs, ["doc_id"]).where("quality >= 0.5").collect()}
    assert kept == set(range(90))


def test_url_verdicts(spark):
    rules = [url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/en/1", "block"),
             url_rules.word_rule("spam", "block")]
    asked = {"http://a.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
             "http://badexample.org/en/1": ("badexample.org", "/en/1", "org/", "allow"),
             "http://example.org": ("example.org", "", None, "allow"),
             "http://spam.org/": ("spam.org", "/", "org/", "allow"),
             "http://x.com/spam/#top": ("x.com", "/spam/", None, "block"),
             "http://x.com/spammer": ("x.com", "/spammer", None, "allow"),
             "no scheme spam": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame([(url, url) for url in [*asked, *asked]], "page_id string, url string")
    found = url_rules.judge(pages, url_rules.rule_table(spark, rules), ["page_id"]).collect()
    assert len(found) == 2 * len(asked)
    assert all((r["host"], r["path"], r["rule"], r["verdict"]) == asked[r["page_id"]] for r in found)


def test_common_kinds_of_unwanted_sites_are_blocked(spark, tmp_path):
    # Made-up addresses that no site rule covers.
    blocked = ["best-betting.net", "bigcasino24.net", "discount-pills.net", "my-pharmacy.net/en/1", "ads.shop.net", "ad.shop.net",
               "click-tracking.net", "erotic-films.net", "free-spyware.net", "shop.net/casino/1"]
    allowed = ["alphabet.net", "specialist.net", "news.ad", "uploads.net", "news.net/lottery/ads", "adverb.net", "essex.net"]
    pages = [(i, f"https://{site}", "") for i, site in enumerate(blocked + allowed)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r["page_id"]: r["verdict"] for r in queries.page_verdicts(spark, str(tmp_path)).collect()}
    assert found == {i: "block" if i < len(blocked) else "allow" for i in range(len(pages))}


def test_round_trip_digests(spark):
    docs = spark.createDataFrame([(t,) for t in [*ODD_TEXTS, None]], "text string")
    coded = byte_bpe.round_trip(F.col("text"), os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken")
    for r in docs.select("text", coded.alias("c")).collect():
        assert r["c"]["decoded_sha256"] == hashlib.sha256((r["text"] or "").encode()).hexdigest()
