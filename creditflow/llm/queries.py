"""The corpus operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditflow.llm import (byte_bpe, clustering, exact_dedup, language_id, license_scan, ngram_join, packing, phrases,
                             quality, secret_scan, sharding, url_rules)
from creditflow.llm import token_counts as unigram
from creditflow.llm.staging import prepare
from creditflow.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that the environment names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _unsigned_crc32(text: Column) -> Column:
    return F.crc32(F.coalesce(text, F.lit("")).cast("binary"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of its equal texts."""
    found = exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"),
                                    with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal size; each document costs 8 bytes besides its text."""
    docs = read_table(spark, data_dir, "documents")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 8
    shards = sharding.assign_shards(docs, size, 24, [F.col("doc_id"), _unsigned_crc32(F.col("text")).alias("text_crc32")])
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def byte_level_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every text encoded to byte-level tokens and decoded again, as digests."""
    docs = read_table(spark, data_dir, "documents")
    prepare(docs)
    coded = byte_bpe.round_trip(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"))
    return docs.select("doc_id", coded.alias("coded")).select("doc_id", "coded.*")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    docs = read_table(spark, data_dir, "documents")
    prepare(docs)
    counts = unigram.count_tokens(F.col("text"), _tokenizer("piece_bpe_32k.model"))
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = language_id.train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    spans = F.transform("found.spans", lambda s: F.concat_ws(":", s["lang"], s["first"], s["end"]))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        F.array_join(spans, ",").alias("word_spans"))


# Host with its subdomains, and the start of the path.
SITE_RULES = [
    url_rules.site_rule("org/", "allow"), url_rules.site_rule("example.org/es/", "block"),
    url_rules.site_rule("example.org/en/1", "block"), url_rules.site_rule("com/fr/", "allow"),
    url_rules.site_rule("com/de/", "block"),
]


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its URL; words of unwanted sites decide where no site rule does."""
    rules = url_rules.rule_table(spark, SITE_RULES + url_rules.unwanted_words())
    return url_rules.judge(read_table(spark, data_dir, "pages"), rules, ["page_id"])


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of secrets in every document, with counts and digests of those found by form alone."""
    kinds = [part.kind for part in secret_scan.PARTS]
    found = secret_scan.find_secrets(read_table(spark, data_dir, "documents"), ["doc_id"])
    names = F.array(*map(F.lit, kinds))
    by_form = F.filter("spans", lambda s: s["kind"] < 3)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def number(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kinds[kind]}")

    return found.select("doc_id", number(0), number(1), number(2), F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


# Too short, or mostly repeated: such documents go whatever their quality is.
HOPELESS = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, quality and verdict of every document."""
    found = quality.assess(read_table(spark, data_dir, "documents"), ["doc_id"], hopeless=HOPELESS)
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        F.expr(HOPELESS).alias("base_failed"),
                        (~F.expr(HOPELESS) & (F.col("quality") >= 0.5)).alias("kept"), "quality")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of those that share 85 % of their four-word shingles."""
    found = ngram_join.find_similar(read_table(spark, data_dir, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vector in one of 40 clusters, with components counted in steps of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    return clustering.cluster(vectors, k=40, rounds=5, scale=256,
                              first=lambda key: F.sha2(F.concat(F.lit("2:"), key.cast("string")), 256))


# Phrases whose every place counts, whatever other licenses a text names there.
LICENSE_PHRASES = [
    license_scan.LicenseRule("cc-by", 0.7, "cc", "cc by", firm=True),
    license_scan.LicenseRule("gpl", 0.9, "public", "general public license", firm=True),
    license_scan.LicenseRule("reserved", 0.6, "reserved", "all rights reserved", firm=True),
]


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, and where the plain license phrases stand."""
    found = license_scan.find_licenses(read_table(spark, data_dir, "documents"), ["doc_id"],
                                       license_scan.signature_rules() + LICENSE_PHRASES)

    def labels(detections: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(detections, lambda d: d["label"]))), ",")

    firm = F.filter("detections", lambda d: d["firm"])
    strengths = F.transform("detections", lambda d: d["strength"])
    return found.select(
        "doc_id", "n_words", F.size(firm).cast("long").alias("n_base"),
        F.get(firm, F.lit(0))["first"].alias("first_word"), F.get(firm, F.size(firm) - 1)["first"].alias("last_word"),
        labels(firm).alias("base_labels"), labels(F.col("detections")).alias("labels"),
        F.coalesce(F.array_max(strengths), F.lit(0.0)).alias("score"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), top=2000, min_count=30)
