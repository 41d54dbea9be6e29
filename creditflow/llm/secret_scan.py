"""Secrets in text, with weak candidates confirmed by the parts that go with them.

Some secrets show by their own form. Others are just long random words, and only
matter next to what they open: an access identifier, a user name or an endpoint.
So the scan collects all these parts as intervals of text. An interval join then
keeps a weak candidate only if such a part lies in its scope: beside it, within
``scope`` characters. A part that overlaps the candidate doesn't count, and words inside
a URL are no candidates, or ordinary links would confirm each other. Only the nearest part on each side can
decide, so the join is a running maximum over a document's sorted intervals, not a
pairing.

Few texts hold any part, and the full patterns are slow. So each pattern has a simple hint
that is tested first, and only texts with a match are taken apart.

Positions count code points from 0, and ends are exclusive.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditflow.llm.staging import PLACE, prepare, staged, with_place


class Part(NamedTuple):
    """A kind of interval. ``minimum`` is the least length of the pattern's ``group``.

    ``hint`` is a quick pattern found in every text that ``pattern`` is found in.
    """

    kind: str
    pattern: str
    role: str  # secret: reported as it is; weak: reported next to a partner
    is_partner: bool = False
    group: int = 0
    minimum: int = 1
    hint: str = ""


PARTS = [
    Part("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         "secret", group=2, minimum=6, hint=r"(?i)[psta](?:assw|ecret|oken|pi_?key)"),
    Part("access", r"AKIA[A-Z0-9]{16,}+", "secret", is_partner=True),
    Part("hex", r"(?<![0-9a-f])[0-9a-f]{24,}+", "secret", hint="[0-9a-f]{24}"),
    # Inside a URL only the password before its host and the values of its keys can be secret.
    # The character before is tested first, as looking further back at every place is slow.
    Part("url", r"""(?i)(?<=:)(?<=://[^\s/@:"'<>]{1,64}:)[^\s/@"'<>]{6,}+(?=@)|"""
                r"(?<==)(?<=[?&](?:key|sig|signature|auth|credential|access_?key)=)[A-Za-z0-9%+/_.-]{16,}+", "secret",
         hint=r"""[:?&](?://[^\s/@:"'<>]+:|[A-Za-z_]+=)"""),
    # Long words with digits in several places.
    Part("linked", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_]*+[0-9]++[A-Za-z+/_]++[0-9])[A-Za-z0-9+/_]{16,}+=*+(?![A-Za-z0-9-])", "weak",
         hint="[0-9][A-Za-z+/_]++[0-9]"),
    Part("user", r"""(?i)\b(?:user(?:name)?|login|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+""",
         "partner", is_partner=True, hint="(?i)[ulc](?:ser|ogin|lient)"),
    Part("endpoint", r"""https?://[^\s"'<>]++|(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9.])""",
         "partner", is_partner=True, hint=r"[0-9:](?://|\.[0-9]{1,3}\.[0-9])"),
]
REDACTED = "[SECRET]"


def _matches(text: Column, part: Part) -> Column:
    """For each match the length of the text since the last one, its own length and whether it counts."""
    # All in one array, since a lambda would split the text again for every match.
    columns = [F.split(text, part.pattern, -1).alias("gap"),
               F.regexp_extract_all(text, F.lit(part.pattern), F.lit(0)).alias("found")]
    if part.group:
        columns.append(F.regexp_extract_all(text, F.lit(part.pattern), F.lit(part.group)).alias("decisive"))
    matches = F.filter(F.arrays_zip(*columns), lambda m: m["found"].isNotNull())  # the last gap has no match behind it
    return F.transform(matches, lambda m: F.struct(
        F.length(m["gap"]).alias("gap"), F.length(m["found"]).alias("length"),
        (F.length(m["decisive" if part.group else "found"]) >= part.minimum).alias("counts")))


def _intervals(placed: DataFrame, text: str, parts: list[Part]) -> DataFrame:
    """A row per part found: place, order of its kind, start, end."""
    body = F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))
    found = placed.select(*PLACE, body.alias("body"))
    hinted = [F.col("body").rlike(part.hint) for part in parts]
    found = found.where(reduce(or_, [hint & F.col("body").rlike(part.pattern) for hint, part in zip(hinted, parts)]))
    found = staged(found.select(*PLACE, F.array(*[
        F.when(hint, _matches(F.col("body"), part)) for hint, part in zip(hinted, parts)]).alias("found")), "secret-parts")
    found = (found.select(*PLACE, F.posexplode("found").alias("kind", "matches"))
             .select(*PLACE, "kind", F.posexplode("matches").alias("number", "m")))
    so_far = Window.partitionBy(*PLACE, "kind").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    return (found.withColumn("end", F.sum(F.col("m.gap") + F.col("m.length")).over(so_far))
            .where("m.counts")
            .select(*PLACE, "kind", (F.col("end") - F.col("m.length")).alias("start"), "end"))


def _reported(intervals: DataFrame, parts: list[Part], scope: int) -> DataFrame:
    """Secrets, and the weak candidates outside them that have a partner in scope."""
    def kinds(chosen: list[bool]) -> Column:
        return F.col("kind").isin([i for i, is_chosen in enumerate(chosen) if is_chosen])

    is_secret, is_partner = kinds([p.role == "secret" for p in parts]), kinds([p.is_partner for p in parts])
    weak = kinds([p.role == "weak" for p in parts])
    endpoint = kinds([p.kind == "endpoint" for p in parts])
    # A weak candidate that is also a partner takes part once as each.
    roles = F.when(is_partner & weak, F.array(F.lit(True), F.lit(False))).otherwise(F.array(is_partner))
    intervals = intervals.select("*", F.explode(roles).alias("confirms"))
    confirms = F.col("confirms")
    # Partners lie where they end, or start, nearest to a candidate; at the same place they come first.
    ended = (Window.partitionBy(*PLACE).orderBy(F.when(confirms, F.col("end")).otherwise(F.col("start")), F.desc("confirms"))
             .rowsBetween(Window.unboundedPreceding, -1))
    starting = (Window.partitionBy(*PLACE)
                .orderBy(F.when(confirms, F.col("start")).otherwise(F.col("end")).desc(), F.desc("confirms"))
                .rowsBetween(Window.unboundedPreceding, -1))
    forward = Window.partitionBy(*PLACE).orderBy("start", "end", "kind").rowsBetween(Window.unboundedPreceding, -1)
    backward = (Window.partitionBy(*PLACE).orderBy(F.desc("start"), F.desc("end"), F.desc("kind"))
                .rowsBetween(Window.unboundedPreceding, -1))
    near = intervals.select(
        "*", F.max(F.when(confirms, F.col("end"))).over(ended).alias("partner_before"),
        F.min(F.when(confirms, F.col("start"))).over(starting).alias("partner_after"),
        F.max(F.when(is_secret | endpoint, F.col("end"))).over(forward).alias("secret_before"),
        F.min(F.when(is_secret, F.col("start"))).over(backward).alias("secret_after"))
    in_scope = (F.coalesce(F.col("start") - F.col("partner_before") <= scope, F.lit(False))
                | F.coalesce(F.col("partner_after") - F.col("end") <= scope, F.lit(False)))
    apart = (F.coalesce(F.col("secret_before") <= F.col("start"), F.lit(True))
             & F.coalesce(F.col("secret_after") >= F.col("end"), F.lit(True)))
    return near.where(is_secret | (weak & ~confirms & in_scope & apart)).select(*PLACE, "start", "kind", "end")


def find_secrets(docs: DataFrame, columns: list[str], text: str = "text",
                 parts: list[Part] = PARTS, scope: int = 200) -> DataFrame:
    """``columns`` of every row with ``spans``: structs of start, kind (index in ``parts``) and end, in order.

    Null and empty text has no spans. Every row is scanned by itself, so repeated
    rows and null ids give the same spans each time.
    """
    prepare(docs)
    placed = with_place(docs)
    reported = _reported(_intervals(placed, text, parts), parts, scope)
    spans = staged(reported.groupBy(*PLACE).agg(
        F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("spans")), "secret-spans")
    nothing = F.array().cast(spans.schema["spans"].dataType)
    return (placed.select(F.struct(*[F.col("doc")[c].alias(c) for c in columns]).alias("given"), *PLACE)
            .join(spans, PLACE, "left").select("given.*", F.coalesce("spans", nothing).alias("spans")))


def redact(docs: DataFrame, text: str = "text", parts: list[Part] = PARTS, scope: int = 200) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``; other text stays as it is."""
    found = find_secrets(docs, docs.columns, text, parts, scope)
    # Between the furthest end so far and the next start lies the text that stays.
    cut = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("kept")),
        lambda done, span: F.struct(
            F.greatest(done["at"], span["end"]).alias("at"),
            F.when(span["start"] >= done["at"], F.concat(
                done["kept"], F.substr(F.col(text), (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int")),
                F.lit(REDACTED))).otherwise(done["kept"]).alias("kept")),
        lambda done: F.concat(done["kept"], F.substr(F.col(text), (done["at"] + 1).cast("int"))))
    return found.select(*[F.when(F.size("spans") > 0, cut).otherwise(F.col(text)).alias(text) if c == text
                          else F.col(c) for c in docs.columns])
