"""Ready-to-run corpus jobs: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm import (
    byte_bpe,
    byte_dedup,
    filter_audit,
    personal_data,
    pivot_search,
    secret_scans,
    shingle_join,
    simhash,
    source_mixing,
    spelling,
    substring_dedup,
    text_classifier,
)
from workledger.llm import quality_rules as rules

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
SHINGLE_WORDS = 3
MOST_BITS = 2
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.18, "es": 0.12}


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def vocabulary_path() -> str:
    """The rank file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def quality_rules(spark: SparkSession, source: str) -> DataFrame:
    """Word, symbol, line and repetition counts of every document, and whether it is kept."""
    return rules.apply_quality_rules(table(spark, source, "documents"), table(spark, source, "labels"))


def token_digests(spark: SparkSession, source: str) -> DataFrame:
    """Encode and decode every document; return its token count and digests of ids and decoded bytes."""
    return digests_of_tokens(table(spark, source, "documents"))


def digests_of_tokens(docs: DataFrame) -> DataFrame:
    return byte_bpe.round_trip(docs, vocabulary_path())


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Passwords, access keys and long hexadecimal strings in every document."""
    found = secret_scans.scan_secrets(table(spark, source, "documents"))
    return with_span_digest(found, [rule.kind for rule in secret_scans.RULES])


def with_span_digest(found: DataFrame, kinds: list[str]) -> DataFrame:
    """Counts per kind and the spans as text, in order, for documents with an array ``spans``."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Quality score of every document, learnt without the third of the labels that is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = table(spark, source, "labels").where(~held_out)
    scored = text_classifier.classify_quality(table(spark, source, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def top_neighbours(spark: SparkSession, source: str) -> DataFrame:
    """The five vectors with the greatest inner product for every fiftieth vector."""
    rows = table(spark, source, "embeddings")
    vectors = rows.select("vec_id", pivot_search.whole_numbers(F.col("embedding")).alias("vector"))
    return pivot_search.search(vectors, F.col("vec_id") % 50 == 0)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, source, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def language_mix(spark: SparkSession, source: str) -> DataFrame:
    """How often to use each document so that languages get their target shares of the words."""
    docs = table(spark, source, "documents")
    return source_mixing.mix_to_weights(docs, labelled_languages(docs, table(spark, source, "labels")), LANGUAGE_WEIGHTS)


def labelled_languages(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The language of the documents that people have labelled as good text."""
    good = labels.where("quality = 1").select("doc_id")
    return docs.select("doc_id", F.col("lang").alias("label")).join(good, "doc_id", "left_semi")


def passages_removed(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without passages of 20 words that came up before."""
    found = substring_dedup.remove_repeated_passages(table(spark, source, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def bytes_removed(spark: SparkSession, source: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one has."""
    found = byte_dedup.remove_repeated_bytes(table(spark, source, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Addresses, card and telephone numbers in every document, and words that disclose them."""
    found = personal_data.mark_personal_data(table(spark, source, "documents"))
    return with_span_digest(found, list(personal_data.PATTERNS))


def similar_document_groups(spark: SparkSession, source: str) -> DataFrame:
    """Number of word shingles and near-duplicate group, by shared shingles, of every document."""
    return shingle_join.similar_documents(table(spark, source, "documents"))


def filter_interactions(spark: SparkSession, source: str) -> DataFrame:
    """What each of five filters removes per language, at every step of every order of the filters."""
    judged = filter_audit.failed_filters(table(spark, source, "documents"))
    return filter_audit.audit(filter_audit.survivors(judged, table(spark, source, "labels")))


def spelling_variants(spark: SparkSession, source: str) -> DataFrame:
    """Words of the documents and the commoner words that they are spelling variants of."""
    return spelling.spelling_variants(table(spark, source, "documents"))
