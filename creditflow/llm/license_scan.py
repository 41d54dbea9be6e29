"""Licenses named in texts, found by an ordered list of signature rules.

Texts are compared as words, so punctuation, line breaks and case don't matter. Each
rule is a regular expression that can match only where one certain word, its keyword,
stands. A text's words are looked up among all keywords first, and only the rules of
the keywords found run. Most texts hold none and run no rule.

Detections then compete. One that lies inside another is dropped, and so is the later
rule's of two that overlap in part: rules are listed from the most to the least
specific. ``license_rules.csv`` holds the rules in that order.
"""

from __future__ import annotations

import csv
import json
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged

# Words are runs of ASCII letters, digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class LicenseRule(NamedTuple):
    """``pattern`` matches whole words in lower case with one space between; ``needs`` is one of them.

    ``strength`` says from 0 to 1 how surely a match names a license. A ``firm`` rule's
    detections are always reported.
    """

    label: str
    strength: float
    needs: str
    pattern: str
    firm: bool = False


def signature_rules() -> list[LicenseRule]:
    """The rules of ``license_rules.csv``, most specific first."""
    table = resources.files("creditflow.llm").joinpath("license_rules.csv").read_text("utf-8")
    return [LicenseRule(row["label"], float(row["strength"]), row["needs"], row["pattern"])
            for row in csv.DictReader(table.splitlines())]


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _matches(body: Column, rule: Column) -> Column:
    """For each match of a rule its number, the words since the last match and its own words."""
    gaps, found = F.split(body, rule["pattern"], -1), F.regexp_extract_all(body, rule["pattern"], F.lit(0))
    # Paired before the function runs for each match, which would otherwise split the text each time.
    matches = F.transform(F.arrays_zip(gaps.alias("gap"), found.alias("text")), lambda m, i: F.struct(
        rule["number"].alias("rule"), i.alias("match"), _spaces(m["gap"]).alias("gap"), _spaces(m["text"]).alias("inner")))
    return F.filter(matches, lambda m: m["inner"].isNotNull())  # the last gap has no match after it


def _constant(values: list, kind: str) -> Column:
    """A list of any length as one constant, which Spark plans faster than a column for each value."""
    return F.from_json(F.lit(json.dumps(values)), kind)


def _detections(words: Column, rules: list[LicenseRule]) -> Column:
    """Matches of all rules whose keyword is among ``words``; null if there is no keyword."""
    table = _constant([{"number": number, "needs": rule.needs, "pattern": f"(?<= )(?:{rule.pattern})(?= )"}
                       for number, rule in enumerate(rules)], "array<struct<number: int, needs: string, pattern: string>>")
    keywords = _constant(sorted({rule.needs for rule in rules}), "array<string>")

    def run(text: Column) -> Column:
        candidates = F.filter(table, lambda rule: F.array_contains(text["keywords"], rule["needs"]))
        return F.flatten(F.transform(candidates, lambda rule: _matches(text["body"], rule)))

    # One text as a list, so that it is put together once and not again for each rule.
    text = F.struct(F.array_intersect(words, keywords).alias("keywords"),
                    F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" ")).alias("body"))
    return F.when(F.arrays_overlap(words, keywords), F.get(F.transform(F.array(text), run), F.lit(0)))


def _resolved(placed: DataFrame) -> DataFrame:
    """``placed`` detections, with ``stands`` false for those that others suppress."""
    here = Window.partitionBy("id").orderBy("first", F.desc("end"), "rule")
    before = here.rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    # Detections that lie in no other start and end in the same order, so neighbours tell of any overlap.
    side = Window.partitionBy("id", "inside").orderBy("first")
    beaten = (((F.lag("end").over(side) > F.col("first")) & (F.lag("rule").over(side) < F.col("rule")))
              | ((F.lead("first").over(side) < F.col("end")) & (F.lead("rule").over(side) < F.col("rule"))))
    return (placed.withColumn("inside", inside)
            .withColumn("stands", ~F.col("inside") & ~F.coalesce(beaten, F.lit(False))))


def find_licenses(docs: DataFrame, columns: list[str], rules: list[LicenseRule] | None = None,
                  text: str = "text") -> DataFrame:
    """``columns`` of every row with the licenses that its text names.

    ``n_words`` counts the text's words. ``detections`` holds, in order, structs of
    ``first`` word (from 0), ``end`` (exclusive), ``label``, ``strength`` and ``firm``.
    Null counts as empty and has none. Every row is scanned by itself, so repeated rows
    and null ids give the same result each time.
    """
    prepare(docs)
    rules = signature_rules() if rules is None else rules
    # Lower case changes letters beyond ASCII too, but none of them into a separator.
    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text).cast("string"), F.lit(""))), SEPARATORS), "")
    scanned = (docs.select(F.struct(*[docs[c] for c in columns]).alias("given"), words.alias("words"))
               .select("given", F.size("words").cast("long").alias("n_words"), _detections(F.col("words"), rules).alias("found"))
               .withColumn("id", F.monotonically_increasing_id()))
    # Stored without the texts, which are read only once.
    scanned = staged(scanned, "license-detections")

    is_found = F.coalesce(F.size("found") > 0, F.lit(False))
    so_far = Window.partitionBy("id", "m.rule").orderBy("m.match").rowsBetween(Window.unboundedPreceding, 0)
    placed = (scanned.where(is_found).select("id", "given", "n_words", F.explode("found").alias("m"))
              .withColumn("end", (F.sum(F.col("m.gap") + F.col("m.inner")).over(so_far)).cast("long"))
              .select("id", "given", "n_words", F.col("m.rule").alias("rule"),
                      (F.col("end") - F.col("m.inner") - 1).alias("first"), "end"))
    about = F.get(_constant([{"label": r.label, "strength": r.strength, "firm": r.firm} for r in rules],
                            "array<struct<label: string, strength: double, firm: boolean>>"), F.col("rule"))
    detections = (_resolved(placed).withColumn("about", about).where("stands or about.firm").groupBy("id")
                  .agg(F.first("given").alias("given"), F.first("n_words").alias("n_words"),
                       F.array_sort(F.collect_list(F.struct("first", "end", "about.*"))).alias("detections")))
    nothing = F.array().cast(detections.schema["detections"].dataType)
    return (scanned.where(~is_found).select("given.*", "n_words", nothing.alias("detections"))
            .unionByName(detections.select("given.*", "n_words", "detections")))
