"""License detections against a plain scan, and the rule table's own promises."""

import random
import re

import pytest

from creditflow.llm import license_scan, queries

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def _plain(text):
    """Words, and the places of the plain phrases, by comparing slices."""
    words = WORD.findall(_lower(text))
    places = [(i, label) for phrase, label in PHRASES.items() for n in [len(phrase.split())]
              for i in range(len(words)) if words[i:i + n] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts that mix license phrases, parts of them, odd characters and a very long text."""
    rng = random.Random(8)
    parts = ["CC BY", "cc", "by", "General Public-License", "GNU general public license", "all", "rights", "reserved",
             "All rights reserved.", "É", "über", "1", "Apache License 2.0", "\n", ",", "CC-BY-SA 4.0", "K", "İ", "🙂"]
    made = [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 30))) for _ in range(150)]
    return [None, "", " .,", "CC BY", "ccby", "cc by cc by", "accby cc-by", "all\trights\nRESERVED", *made, made[0],
            " ".join(rng.choice(parts) for _ in range(60_000))]


def test_phrase_places_equal_a_plain_scan(spark, texts, tmp_path):
    # "found" and "id" clash with names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, id int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"]: r for r in queries.document_licenses(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        r = found[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == _plain(text), text
        assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_specific_licenses_win(spark):
    wanted = {
        "Licensed under the Apache License, Version 2.0 (the \"License\")": ["apache-2.0"],
        "This text is CC BY-SA 4.0.": ["cc-by-sa"], "See https://creativecommons.org/licenses/by-nc/4.0/": ["cc-by-nc"],
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of "
        "the License, or (at your option) any later version.": ["gpl-2.0"],
        "SPDX-License-Identifier: MIT": ["mit"], "Dual: MIT License or BSD 3-clause license": ["mit", "bsd-3-clause"],
        "Alle Rechte vorbehalten": ["reserved"], "The apache and the gnu ran free.": [], "mitlicense": []}
    docs = spark.createDataFrame([(t,) for t in wanted], "text string")
    found = license_scan.find_licenses(docs, ["text"]).collect()
    assert {r["text"]: [d["label"] for d in r["detections"]] for r in found} == wanted


def test_overlaps_go_to_the_earlier_rule(spark):
    rules = [license_scan.LicenseRule("first", 1.0, "b", "b c"), license_scan.LicenseRule("second", 1.0, "b", "a b"),
             license_scan.LicenseRule("whole", 1.0, "d", "d e f"), license_scan.LicenseRule("part", 1.0, "e", "e"),
             license_scan.LicenseRule("firm", 1.0, "e", "e f", firm=True)]
    docs = spark.createDataFrame([("a b c", 1), ("a b", 2), ("d e f", 3), ("e", 4), ("", 5)], "text string, n int")
    found = {r["n"]: [d["label"] for d in r["detections"]] for r in license_scan.find_licenses(docs, ["n"], rules).collect()}
    assert found == {1: ["first"], 2: ["second"], 3: ["whole", "firm"], 4: ["part"], 5: []}
    assert license_scan.find_licenses(docs.limit(0), ["n"], rules).count() == 0


def test_every_rule_names_a_whole_word_of_its_pattern():
    rules = license_scan.signature_rules()
    assert len(rules) > 200
    for rule in rules:
        assert rule.needs in re.findall(r"[\w©]+", rule.pattern.replace("(?:", "(")), rule
