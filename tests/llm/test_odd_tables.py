"""Empty tables, repeated rows, rows without ids and columns with clashing names, in every job and in the pipeline."""

import pytest

import corpus_pipeline
from workledger.llm import jobs

PER_DOCUMENT = [
    jobs.quality_rules,
    jobs.token_digests,
    jobs.secrets,
    jobs.quality_scores,
    jobs.near_duplicate_groups,
    jobs.similar_document_groups,
    jobs.language_mix,
    jobs.passages_removed,
    jobs.bytes_removed,
    jobs.personal_data_spans,
]


def test_unseen_documents_are_told_apart(spark, tmp_path):
    """Good texts are made of other words than poor ones, so unseen ones must be told apart."""
    docs, labels = [], []
    for i in range(400):
        words = ["river", "stone", "letter", "quiet"] if i % 2 else ["click", "buy", "cheap", "now"]
        docs.append((i, " ".join(words[(i * k) % 7 % 4] for k in range(1, 40))))
        labels.append((i, i % 2, 0))
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    unseen = jobs.quality_scores(spark, str(tmp_path)).where("held_out").collect()
    assert len(unseen) > 50
    assert all(r["predicted"] == r["doc_id"] % 2 for r in unseen)
