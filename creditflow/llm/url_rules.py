"""URL verdicts from pattern rules, found by their rarest literal token.

Running every rule's regular expression on every URL doesn't scale with the rule
list. A rule can only match a URL that holds all its literal tokens, so each rule
is indexed by the one that the fewest URLs hold. A URL's tokens then fetch a few
candidate rules, and only those run their regular expressions. Rules without a
usable token are candidates for every URL.
"""

from __future__ import annotations

import csv
import re
from importlib import resources
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm.staging import prepare, staged

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Held by every URL; the index entry of rules without a literal token.
ANY = ""


class UrlRule(NamedTuple):
    """``pattern`` is searched in host + path; every URL it matches must hold all ``tokens``."""

    name: str
    verdict: str
    pattern: str
    tokens: list[str]
    is_site: bool = False


def site_rule(site: str, verdict: str) -> UrlRule:
    """A rule for a host with its subdomains and a path prefix, like ``example.org/news/``."""
    quoted = re.sub(r"([^A-Za-z0-9/])", r"\\\1", site)
    # Letters and digits at the end may go on in the URL, so they aren't a whole token.
    tokens = re.findall(r"[A-Za-z0-9]+(?=[^A-Za-z0-9])", site)
    return UrlRule(site, verdict, rf"^(?:[^/]*\.)?{quoted}", tokens, True)


# Where a word counts: between other characters in the whole URL, in the host, or in the
# host before its top-level domain; or inside longer words of the host.
PLACES = {
    "url": "(?<![A-Za-z0-9]){}(?![A-Za-z0-9])",
    "host": "^[^/]*(?<![A-Za-z0-9]){}(?![A-Za-z0-9])",
    "subdomain": r"^[^/]*(?<![A-Za-z0-9]){}(?![A-Za-z0-9])[^/]*\.",
    "inside": "^[^/]*{}",
}


def word_rule(word: str, verdict: str, place: str = "url") -> UrlRule:
    """A rule for URLs with ``word`` (letters and digits) at a place of ``PLACES``."""
    return UrlRule(word, verdict, PLACES[place].format(word), [] if place == "inside" else [word])


def unwanted_words() -> list[UrlRule]:
    """Rules that block common kinds of unwanted sites, from the table ``unwanted_words.csv``.

    Words that ordinary pages also use in their paths count in the host only.
    """
    table = resources.files("creditflow.llm").joinpath("unwanted_words.csv").read_text("utf-8")
    return [word_rule(row["word"], "block", row["place"]) for row in csv.DictReader(table.splitlines())]


def rule_table(spark: SparkSession, rules: list[UrlRule]) -> DataFrame:
    """``rules`` as a table; larger lists can be stored and read with the same columns."""
    rows = [F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"),
                     F.array(*map(F.lit, r.tokens)).cast("array<string>").alias("tokens"),
                     F.lit(r.is_site).alias("is_site")) for r in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty for null or without ``://``."""
    scheme_end = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(scheme_end > 0, F.substr(url, scheme_end + 3)).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def _tokens(site: str) -> Column:
    return F.array_distinct(F.concat(F.array(F.lit(ANY)), F.split(site, "[^A-Za-z0-9]+")))


def judge(pages: DataFrame, rules: DataFrame, columns: list[str], url: str = "url",
          otherwise: str = "allow") -> DataFrame:
    """``columns`` of every row with its host, path, site rule, verdict and the deciding rule.

    Site rules win over other patterns, then the longest name wins; equal names go
    by verdict, ``block`` last to win. Each distinct URL is judged once, so repeated
    rows and a URL that many rows share cost little. Null URLs get ``otherwise``.
    """
    prepare(pages)
    host, path = host_and_path(F.col(url).cast("string"))
    rows = pages.select(F.struct(*columns).alias("given"), host.alias("host"), path.alias("path"))
    rows = rows.withColumn("site", F.concat("host", "path"))
    sites = rows.select("site").distinct().withColumn("token", F.explode(_tokens("site")))

    rules = rules.withColumn("tokens", F.when(F.size("tokens") > 0, F.col("tokens")).otherwise(F.array(F.lit(ANY))))
    entries = rules.withColumn("token", F.explode("tokens")).drop("tokens")
    held = (sites.join(staged(entries.select("token").distinct(), "rule-tokens"), "token", "left_semi")
            .groupBy("token").agg(F.count("*").alias("urls")))
    rule = ["name", "verdict", "pattern", "is_site"]
    index = (entries.join(held, "token", "left").groupBy(*rule)
             .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))
    # Stored, so that its true size decides whether it is broadcast.
    index = staged(index, "rule-index")

    rank = F.struct("is_site", F.length("name"), "name", "verdict")
    decided = (sites.join(index, "token").where(F.regexp_like("site", F.col("pattern")))
               .groupBy("site").agg(F.max_by(F.struct(*rule), rank).alias("rule")))
    return (rows.join(decided, "site", "left")
            .select("given.*", "host", "path", F.when(F.col("rule.is_site"), F.col("rule.name")).alias("rule"),
                    F.coalesce("rule.verdict", F.lit(otherwise)).alias("verdict"),
                    F.col("rule.name").alias("decided_by")))
