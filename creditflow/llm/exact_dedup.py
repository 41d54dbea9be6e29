"""Exact duplicates by a stream of fingerprints through disk-backed keyed state.

Two texts are equal when they are identical without their ASCII white space. A
streaming aggregate keeps one state entry per digest, without expiry, in the
RocksDB state store: the document that stays, where its text lies (file and
row), and the number of copies. Every other document of an entry with copies is
a hit, and its full bytes are compared with the text found at the entry's
location before it counts as a duplicate.

A group of any size costs one state entry, because copies are summed up within
each task before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditflow.llm.staging import PLACE, in_files, prepare, staged, with_place
from creditflow.session import new_run_dir

WHITE_SPACE = "\t\n\x0b\f\r "


def without_white_space(text: Column) -> Column:
    """``text`` without ASCII white space; null becomes empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def register(fingerprints: DataFrame) -> DataFrame:
    """The keyed state after streaming every fingerprint through it.

    One row per digest: ``digest``, ``keeper`` (size_order, no_id, doc_id, file, row)
    and ``copies``.
    """
    spark = fingerprints.sparkSession
    checkpoint = new_run_dir(spark, "dedup-state")
    source = new_run_dir(spark, "dedup-fingerprints")
    # Entries are small: reserving 4 MB of disk ahead for each partition would mostly be waste.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.allowFAllocate", "false")
    fingerprints.write.parquet(source)
    arriving = spark.readStream.schema(fingerprints.schema).parquet(source)
    state = arriving.groupBy("digest").agg(_keeper(), F.count("*").alias("copies"))
    (state.writeStream.format("noop").outputMode("update")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True)
     .start().awaitTermination())
    return (spark.read.format("statestore").load(checkpoint)
            .select("key.digest", F.col("value.min").alias("keeper"),
                    F.col("value.count").alias("copies")))


def _keeper() -> Column:
    """Of equal texts the longest original stays, then the smallest id, then the first row."""
    return F.min(F.struct((-F.col("n_points")).alias("size_order"),
                          F.col("doc_id").isNull().alias("no_id"), "doc_id", *PLACE)).alias("keeper")


def find_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Mark every document as kept or as a copy of the one that stays.

    Returns a row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``digest`` and the document's place (``file``, ``row``). Null text counts as
    empty. Of repeated rows exactly one is kept; a null id loses to any other id.
    Texts that share a digest but differ in their bytes are grouped by their bytes.
    """
    prepare(docs)
    placed = with_place(docs)
    original = F.coalesce(F.col("doc")[text].cast("string"), F.lit(""))
    squeezed = without_white_space(F.col("doc")[text])
    fingerprints = placed.select(F.col("doc")[doc_id].alias("doc_id"), digest(squeezed).alias("digest"),
                                 F.length(original).alias("n_points"), *PLACE)
    fingerprints = staged(fingerprints, "fingerprints")
    registry = staged(register(fingerprints), "dedup-registry")

    repeated = registry.where("copies > 1").select("digest", "keeper")
    texts = placed.select(squeezed.alias("bytes"), *PLACE).withColumn("digest", digest(F.col("bytes")))
    hits = staged(texts.join(repeated, "digest"), "dedup-hits")
    is_keeper = (F.col("file") == F.col("keeper.file")) & (F.col("row") == F.col("keeper.row"))
    contents = hits.where(is_keeper).select("digest", F.col("bytes").alias("kept_bytes"))
    differing = staged(hits.where(~is_keeper).join(contents, "digest")
                       .where("bytes <> kept_bytes").select("digest", "bytes", *PLACE), "dedup-differing")

    columns = ["doc_id", F.col("keeper.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
               is_keeper.alias("kept"), "digest", *PLACE]
    if differing.isEmpty():
        return fingerprints.join(registry, "digest").select(*columns)
    return _regroup(fingerprints, registry, differing).select(*columns)


def _regroup(fingerprints: DataFrame, registry: DataFrame, differing: DataFrame) -> DataFrame:
    """Groups when some texts share a digest with a different text."""
    strays = fingerprints.join(differing.drop("digest"), PLACE)
    groups = strays.groupBy("digest", "bytes").agg(_keeper(), F.count("*").alias("copies"))
    strays = strays.join(groups, ["digest", "bytes"]).drop("bytes")
    fewer = differing.groupBy("digest").agg(F.count("*").alias("strayed"))
    registry = (registry.join(fewer, "digest", "left")
                .withColumn("copies", F.col("copies") - F.coalesce("strayed", F.lit(0))).drop("strayed"))
    same = fingerprints.join(differing.select(*PLACE), PLACE, "left_anti").join(registry, "digest")
    return same.unionByName(strays)


def drop_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``docs`` without the copies that ``find_duplicates`` marks."""
    docs = in_files(docs)
    copies = staged(find_duplicates(docs, text, doc_id).where("not kept").select(*PLACE), "copies")
    return with_place(docs).join(copies, PLACE, "left_anti").select("doc.*")
