"""Exact Jaccard join of documents on word shingles with a token-group matrix.

Documents with equal shingle sets form a class, and one of each goes on. Similar
classes are put into groups of bounded size. The matrix holds, for each shingle,
the groups in whose union it lies. A document looks its shingles up there, which
bounds its overlap with every member of a group at once, and only groups that may
hold a partner are opened and compared exactly.

Only the leading shingles of a set take part: two sets of the asked similarity share
at least ``SHARED`` of their first ones in any common order. The order starts with
the rarest, so a passage that many documents share brings few of them together. The
larger set of a pair asks and the smaller one is asked, which needs about half as
many shingles in the matrix. An opened group reports a spanning tree of the links
found in it, which connects the same documents as all links do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.components import connected_components
from creditflow.llm.shingles import shingle_set
from creditflow.llm.staging import PLACE, in_files, prepare, staged, with_place

# Leading shingles that two similar sets must share.
SHARED = 2
# Expected members of a large group, and queries that one task compares with it.
GROUP_SIZE = 256
# The most frequent shingles, at most this many, are ordered by frequency behind all
# others; they travel to every task at 16 bytes each.
LISTED_SHINGLES = 1_000_000
# Shingles counted together before the rare ones are dropped.
COUNTED_AT_ONCE = 2_000_000


def needed_overlap(size: int, percent: int) -> int:
    """The least overlap of a set of ``size`` with a partner: ``percent`` of its size, rounded up."""
    return -(-size * percent // 100)


def common_shingles(bodies: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of ``bodies`` (column ``body``, UTF-8), sorted, and their counts.

    Every document is counted, but a batch drops shingles that it holds only once, so
    counts of rare ones are too low. That changes the order, not the result.
    """
    def frequent(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, counts = np.unique(np.concatenate(held), return_counts=True)
        often = counts > 1
        return pa.record_batch([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])], ["shingle", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for body in batch["body"].to_pylist():
                held.append(shingle_set(body, words))
                size += len(held[-1])
                if size >= COUNTED_AT_ONCE:
                    yield frequent(held)
                    held, size = [], 0
        if held:
            yield frequent(held)

    counted = staged(bodies.mapInArrow(count, "shingle bigint, n bigint").groupBy("shingle").agg(F.sum("n").alias("n")),
                     "repeated-shingles")
    # Shingles for each frequency up to the limit: far fewer rows than shingles.
    frequencies = counted.groupBy(F.least("n", F.lit(LISTED_SHINGLES)).alias("n")).agg(F.count("*").alias("shingles"))
    listed, least = 0, None
    for row in frequencies.orderBy(F.desc("n")).collect():
        listed += row["shingles"]
        if listed > LISTED_SHINGLES:
            break
        least = row["n"]
    found = counted.where(F.col("n") >= least if least else F.lit(False)).toArrow()
    shingles = found["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(shingles)
    return shingles[order], found["n"].to_numpy()[order]


def describe(body: Column, words: int, percent: int, common: tuple[np.ndarray, np.ndarray]) -> Column:
    """Struct of set size, digest, signature (its most frequent shingle) and leading shingles."""
    shingles, counts = common
    fields = [("size", pa.int64()), ("digest", pa.binary()), ("signature", pa.int64()),
              ("leading", pa.list_(pa.int64()))]

    def one(text: bytes) -> dict:
        own = shingle_set(text, words)
        if not len(own):
            return {"size": 0, "digest": None, "signature": None, "leading": []}
        how_common = np.zeros(len(own), np.int64)
        if len(shingles):
            at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            how_common = np.where(shingles[at] == own, counts[at], 0)
        overlap = needed_overlap(len(own), percent)
        leading = own[np.argsort(how_common, kind="stable")[:len(own) - overlap + min(SHARED, overlap)]]
        return {"size": len(own), "digest": xxhash.xxh3_128_digest(own.tobytes()),
                "signature": int(own[how_common.argmax()].view(np.int64)), "leading": leading.view(np.int64)}

    @F.arrow_udf("struct<size: bigint, digest: binary, signature: bigint, leading: array<bigint>>")
    def described(texts: pa.Array) -> pa.Array:
        return pa.array([one(text) for text in texts.to_pylist()], pa.struct(fields))

    return described(body)


def shared_tokens(classes: DataFrame, percent: int) -> DataFrame:
    """Leading shingles that several classes hold, of the classes that hold enough of them for a partner.

    Few are shared, so only what finds them is shuffled with all of them. ``asked`` marks
    those that a larger partner, of which the overlap is a larger share, can rely on.
    """
    asked = F.expr(f"position < size - ceil(size * {2 * percent} / {100 + percent}) + {SHARED}")
    tokens = (classes.select("number", "size", F.posexplode("leading").alias("position", "token"))
              .select("token", "number", asked.alias("asked")))
    held = tokens.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1").select("token")
    tokens = staged(tokens.join(held, "token"), "shared-shingles")
    enough = (tokens.groupBy("number").agg(F.count("*").alias("n"))
              .join(classes.select("number", "group_id", "size"), "number")
              .where(F.col("n") >= _least_shared(percent)).drop("n"))
    return staged(tokens.join(enough, "number"), "matching-shingles")


def _least_shared(percent: int) -> Column:
    return F.expr(f"least({SHARED}, ceil(size * {percent} / 100))")


def candidate_groups(tokens: DataFrame, percent: int) -> DataFrame:
    """Pairs of a ``number`` and a ``group_id`` that may hold a partner of at most its size."""
    matrix = (tokens.where("asked").groupBy("token", F.col("group_id").alias("other"))
              .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"), F.min("number").alias("holder"), F.max("number").alias("last_holder")))
    # A class in its own group needs another holder than itself.
    may_match = (((F.col("holder") != F.col("number")) | (F.col("last_holder") != F.col("number")))
                 & (F.col("smallest") <= F.col("size")) & (F.col("largest") * 100 >= F.col("size") * percent))
    shared = tokens.join(matrix, "token").where(may_match).groupBy("number", "other").agg(
        F.count("*").alias("shared"), F.first("size").alias("size"))
    return shared.where(F.col("shared") >= _least_shared(percent)).select("number", F.col("other").alias("group_id"))


def spanning_links(members: list[np.ndarray], others: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar among ``members`` and between them and ``others``.

    Sets are numbered through both lists.
    """
    sets = [*members, *others]
    sizes = np.array([len(s) for s in sets])
    tokens = np.concatenate(members)
    owners = np.repeat(np.arange(len(members)), sizes[:len(members)])
    order = np.argsort(tokens, kind="stable")
    tokens, owners = tokens[order], owners[order]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, own in enumerate(sets):
        first, last = np.searchsorted(tokens, own, "left"), np.searchsorted(tokens, own, "right")
        lengths = last - first
        # All positions from first to last of each shingle, one after another.
        at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        overlap = np.bincount(owners[at], minlength=len(members))
        union = sizes[:len(members)] + len(own) - overlap
        for j in np.flatnonzero(100 * overlap >= percent * union).tolist():
            a, b = find(i), find(j)
            if a != b:
                root[a] = b
                links.append((i, j))
    return links


def similar_links(placed: DataFrame, classes: DataFrame, text: str, words: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` between digests that connect all similar classes."""
    tokens = shared_tokens(classes, percent)
    asking = staged(candidate_groups(tokens, percent), "candidate-groups")
    # A group is compared in parts: each has all its members and a share of those that ask.
    opened = staged(asking.groupBy("group_id").agg(F.ceil(F.count("*") / GROUP_SIZE).alias("parts")), "opened-groups")
    members = (tokens.select("number", "group_id").distinct().join(opened, "group_id")
               .select("group_id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"),
                       "number", F.lit(True).alias("is_member")))
    others = asking.join(opened, "group_id").select(
        "group_id", F.pmod(F.xxhash64("number"), "parts").alias("part"), "number", F.lit(False).alias("is_member"))
    compared = members.union(others).groupBy("group_id", "part", "number").agg(F.max("is_member").alias("is_member"))
    where = staged(compared.join(classes.select("number", "digest", *PLACE), "number").drop("number"), "compared-places")
    # Texts go from the documents' files straight to the groups that compare them.
    body = F.coalesce(F.col("doc")[text].cast("binary"), F.lit(b""))
    texts = placed.join(where, PLACE).select("group_id", "part", "is_member", "digest", body.alias("body"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.sort_by([("is_member", "descending"), ("digest", "ascending")])
        digests, sets = group["digest"].to_pylist(), [shingle_set(b, words) for b in group["body"].to_pylist()]
        n = sum(group["is_member"].to_pylist())
        links = spanning_links(sets[:n], sets[n:], percent) if n else []
        return pa.table([pa.array([digests[i] for i, _ in links], pa.binary()),
                         pa.array([digests[j] for _, j in links], pa.binary())], ["a", "b"])

    return texts.groupBy("group_id", "part").applyInArrow(compare, "a binary, b binary")


def find_similar(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                 doc_id: str = "doc_id") -> DataFrame:
    """Put every document into the component of those it is linked with, directly or through others.

    Two documents are linked when their sets of ``words``-word shingles have a Jaccard
    similarity of ``percent`` or more. Returns a row per input row: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id in the component), ``component``
    (null without words) and the document's place. Null text and text without words
    is linked with nothing and keeps its own id. Null ids never name a component
    unless it has no other.
    """
    prepare(docs)
    placed = with_place(docs)
    body = F.coalesce(F.col("doc")[text].cast("binary"), F.lit(b""))
    common = common_shingles(placed.select(body.alias("body")), words)
    sets = staged(placed.select(F.col("doc")[doc_id].alias("doc_id"), *PLACE,
                                describe(body, words, percent, common).alias("set")), "shingle-sets")
    sets = sets.select("doc_id", *PLACE, "set.*")

    classes = (sets.where("size > 0").groupBy("digest")
               .agg(F.min(F.struct(*PLACE, "size", "signature", "leading")).alias("first")).select("digest", "first.*"))
    classes = staged(classes.withColumn("number", F.monotonically_increasing_id()), "shingle-classes")
    large = staged(classes.groupBy("signature").agg(F.count("*").alias("n")).where(F.col("n") > GROUP_SIZE), "large-groups")
    part = F.pmod(F.xxhash64("digest"), F.ceil(F.coalesce("n", F.lit(1)) / GROUP_SIZE))
    classes = classes.join(large, "signature", "left").withColumn("group_id", F.xxhash64("signature", part)).drop("n")

    roots = connected_components(similar_links(placed, classes, text, words, percent))
    rows = (sets.join(roots.withColumnRenamed("node", "digest"), "digest", "left")
            .withColumn("component", F.coalesce("root", "digest")))
    # Stored, so that Spark can split a large component's rows over several tasks.
    ids = staged(rows.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("component_id")), "component-ids")
    return (rows.join(ids, "component", "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
                    "component", *PLACE))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80, text: str = "text",
                     doc_id: str = "doc_id") -> DataFrame:
    """``docs`` with the smallest id of each component; documents without words all stay.

    Of repeated ids in a component one row stays, and null ids go first.
    """
    docs = in_files(docs)
    found = staged(find_similar(docs, words, percent, text, doc_id)
                   .where("component is not null").select("component", "doc_id", *PLACE), "components")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)
    stays = found.groupBy("component").agg(F.min(order).alias("stays"), F.count("*").alias("n")).where("n > 1")
    stays = staged(stays, "staying")  # so that a large component's rows can be split
    dropped = found.join(stays, "component").where(F.struct(*PLACE) != F.struct("stays.file", "stays.row")).select(*PLACE)
    return with_place(docs).join(staged(dropped, "near-copies"), PLACE, "left_anti").select("doc.*")
