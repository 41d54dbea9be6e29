"""From raw documents to packed training sequences.

``run`` applies the stages in order. Each works on what the one before it kept, is
written to the shared work area as Parquet and read back, so a failure never
repeats the stages that are done. All stages but the last return documents with
their original columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import exact_dedup, language_id, ngram_join, packing, secret_scan
from creditflow.llm.staging import prepare, staged
from creditflow.sources.tables import read_table


def identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in which a language can be identified; those without any letter go.

    Without labels there is no language to learn, and all documents with a letter stay.
    """
    prepare(docs)
    model = language_id.train(docs if "lang" in docs.columns else docs.withColumn("lang", F.lit(None).cast("string")))
    if not model.languages:
        return docs.where(F.regexp_like("text", F.lit(r"\p{L}")))
    found = docs.withColumn("found_language", language_id.identify(F.col("text"), model)["lang"])
    return found.where(F.col("found_language") != language_id.UNDETERMINED).select(*docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return ngram_join.keep_one_of_each(docs, words=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced."""
    redacted = secret_scan.redact(docs)
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of all documents, with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language identification", identified),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("secret redaction", without_secrets),
    ("sequence packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
