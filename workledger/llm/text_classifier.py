"""Fitting a subword classifier to labelled documents and applying it to all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm import subwords
from workledger.llm.texts import map_texts, sample_rows


def fit_classifier(docs: DataFrame, labels: DataFrame, most: int = 2_000) -> subwords.TextClassifier:
    """Learn ``labels`` (doc_id, label) from the whole texts of at most ``most`` labelled documents.

    The sample has its size from ``most`` alone, so it is broadcast to find
    its texts and its hashed features are gathered to train on.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull()).select("doc_id", "label")
    chosen = sample_rows(known.dropDuplicates(["doc_id"]), "doc_id", most).toPandas()
    if chosen.empty:
        return subwords.fit([], [])
    label_of = dict(zip(chosen["doc_id"], chosen["label"], strict=True))
    ids = docs.sparkSession.createDataFrame(chosen[["doc_id"]])
    rows = map_texts(
        docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id", "left_semi"),
        "buckets array<int>, shares array<float>",
        lambda: lambda texts: map(subwords.document_features, texts),
    ).toPandas()
    rows = rows.sort_values("doc_id", kind="stable")
    return subwords.fit(list(zip(rows["buckets"], rows["shares"], strict=True)), [label_of[i] for i in rows["doc_id"]])


def classify(docs: DataFrame, model: subwords.TextClassifier) -> DataFrame:
    """``doc_id``, ``n_words`` and ``probabilities`` (one for each of ``model.classes``) of every whole text.

    An empty or null text gets the probabilities of a text without features.
    """

    def start():
        score = model.scorer()

        def work(texts: list[str]):
            for at in range(0, len(texts), 200):
                counts, probabilities = score(texts[at : at + 200])
                yield from zip(counts.tolist(), probabilities)

        return work

    return map_texts(docs, "n_words long, probabilities array<double>", start)


def classify_quality(docs: DataFrame, labels: DataFrame, most: int = 2_000) -> DataFrame:
    """``doc_id``, ``score`` (probability of quality 1) and ``predicted`` of every document.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1; other values are
    ignored).  Without labels every score is 0.5.
    """
    model = fit_classifier(docs, labels.where(F.col("quality").isin(0, 1)).withColumnRenamed("quality", "label"), most)
    if 1 in model.classes:
        score = F.col("probabilities")[model.classes.index(1)]
    else:
        score = F.lit(0.0 if 0 in model.classes else 0.5)
    scored = classify(docs, model).select("doc_id", score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
