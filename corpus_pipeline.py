"""A training corpus from raw documents, in five stages.

    quality rules     poor documents go
    near duplicates   one document of each group stays
    secret scan       credentials are blanked out of the texts
    language mix      documents of rarer languages are repeated
    tokens            texts become token ids, here returned as counts and digests

Each stage takes the session, the documents so far and the folder of the
tables, and works on all documents that the one before it kept.  Every stage
but the last returns the columns of its input.  Within a stage a document is
known by its id and text together, so rows that share an id, or have none, are
documents of their own if their texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.llm import jobs, quality_rules, secret_scans, simhash, source_mixing
from workledger.session import materialize


def _key() -> Column:
    """The same for two rows only if both their ids and their texts are equal."""
    return F.concat_ws(":", F.sha2(F.coalesce("text", F.lit("")), 256), F.col("doc_id").cast("string"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _keyed_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The labels of ``docs``, with keys for ids."""
    keys = docs.select("doc_id", _key().alias("_key"))
    return labels.join(keys, "doc_id").withColumn("doc_id", F.col("_key")).drop("_key").distinct()


def _of_documents(docs: DataFrame, found: DataFrame, how: str = "left_semi") -> DataFrame:
    """Documents as one column ``doc``, so that no name clashes, joined with what was found about their keys."""
    docs = docs.select(F.struct("*").alias("doc"), _key().alias("key"))
    return docs.join(found, docs["key"] == found["doc_id"], how)


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    judged = quality_rules.apply_quality_rules(_keyed(docs), _keyed_labels(docs, jobs.table(spark, source, "labels")))
    return _of_documents(docs, judged.where("kept").select("doc_id")).select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Of each group the row with the smallest id stays, or one without an id if none has any."""
    groups = simhash.near_duplicates(_keyed(docs), jobs.SHINGLE_WORDS, jobs.MOST_BITS).select("doc_id", "component_id").distinct()
    ids = docs.select(F.col("doc_id").alias("id"), _key().alias("doc_id"))
    order = F.struct(F.col("id").isNull().alias("without"), "id", "doc_id")
    first = ids.join(groups, "doc_id").groupBy("component_id").agg(F.min(order).alias("first")).select("first.doc_id")
    return _of_documents(docs, first).dropDuplicates(["key"]).select("doc.*")


def blank_secrets(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    found = secret_scans.scan_secrets(_keyed(docs)).where(F.size("spans") > 0).dropDuplicates(["doc_id"])
    text = secret_scans.redact("doc.text", F.coalesce("spans", F.array()))
    clean = _of_documents(docs, found, "left").select("doc", text.alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return clean.select([changed.get(name, F.col("doc")[name]).alias(name) for name in docs.columns])


def mix_languages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    keyed = _keyed(docs)
    labelled = jobs.labelled_languages(keyed, _keyed_labels(docs, jobs.table(spark, source, "labels")))
    mixed = source_mixing.mix_to_weights(keyed, labelled, jobs.LANGUAGE_WEIGHTS, least=1.0, grow=True)
    joined = _of_documents(docs, mixed.select("doc_id", "copies").dropDuplicates(["doc_id"]), "inner")
    return joined.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def count_tokens(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    return jobs.digests_of_tokens(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", blank_secrets),
    ("language mix", mix_languages),
    ("tokens", count_tokens),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """All stages over ``documents``; each stage's result is written before the next one reads it."""
    docs = jobs.table(spark, source, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, source), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, source)
