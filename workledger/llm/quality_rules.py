"""Keep or reject documents by their statistics.

Two fixed rules reject texts that are very short or mostly repeat themselves.
The others are judged by gradient-boosted trees over the statistics, learnt
from labelled documents; more symbols, capitals, digits or repetition can
only lower a document's score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from workledger.llm import boosted_trees
from workledger.llm.texts import SPACES, map_texts, sample_rows
from workledger.session import materialize

LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

# What the trees see of a document, with +1 or -1 where growth may only raise or lower its quality.
FEATURES = {
    "log_words": 0,
    "word_length": 0,
    "symbol_share": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "capital_share": -1,
    "digit_share": -1,
    "exclamation_share": -1,
    "distinct_word_share": 0,
    "words_per_line": 0,
    "stop_share": 0,
}
STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, features array<double>"


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_SPACE, _SYMBOL, _DIGIT = _bytes_in(SPACES), _bytes_in("#*$%&|<>"), _bytes_in("0123456789")
_CAPITAL, _STOP = _bytes_in("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _bytes_in(".,;:?")
_CONTINUES = (np.arange(256) & 0xC0) == 0x80  # bytes that continue a character in UTF-8


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more in ``words``."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pairs = ids[:-1] * len(number) + ids[1:]
    if len(number) > 2_000_000:  # a product of three numbers would not fit
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(number) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    again = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        again[order[1:][same] + shift] = True
        again[order[:-1][same] + shift] = True
    return int(again.sum())


def text_statistics(text: str) -> tuple:
    """The row of ``STATISTICS`` for one text."""
    data = text.encode()
    words = data.split()
    n = len(words)
    byte = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    characters = int(byte[~_CONTINUES & ~_SPACE].sum())
    symbols = int(byte[_SYMBOL].sum())
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    repeated_lines = len(lines) - len(set(lines))
    again = repeated_words(words)
    per_character, per_word, per_line = 1 / max(characters, 1), 1 / max(n, 1), 1 / max(len(lines), 1)
    features = [
        float(np.log1p(n)),
        characters * per_word,
        symbols * per_character,
        repeated_lines * per_line,
        again * per_word,
        float(byte[_CAPITAL].sum()) * per_character,
        float(byte[_DIGIT].sum()) * per_character,
        float(byte[ord("!")]) * per_character,
        len(set(words)) * per_word,
        n * per_line,
        float(byte[_STOP].sum()) * per_word,
    ]
    return n, characters, symbols, repeated_lines, again, features


def document_statistics(docs: DataFrame) -> DataFrame:
    """One row of ``STATISTICS`` per row of ``docs``, over whole texts; a null text has no words."""
    return map_texts(docs, STATISTICS, lambda: lambda texts: map(text_statistics, texts))


def fit_rules(statistics: DataFrame, labels: DataFrame, most: int = 20_000) -> boosted_trees.BoostedTrees:
    """Trees that tell ``quality`` 1 from 0, learnt from at most ``most`` labelled documents."""
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    chosen = sample_rows(known.select("doc_id", "quality"), "doc_id", most)
    rows = statistics.join(F.broadcast(chosen), "doc_id").select("features", "quality").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, len(FEATURES))
    return boosted_trees.fit(features, rows["quality"].to_numpy(dtype=float), list(FEATURES.values()))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Statistics and verdict of each document.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor).  Returns
    doc_id, the counts, ``base_failed`` (a fixed rule rejects it), ``score``
    (probability of good quality) and ``kept``.  Repeated rows each get a row.
    Null and empty texts fail the word minimum.  Without usable labels every
    document that passes the fixed rules is kept.
    """
    statistics = materialize(document_statistics(docs), "document-statistics")
    model = fit_rules(statistics, labels)

    @F.pandas_udf("double")
    def score(features):
        return pd.Series(model.probability(np.stack(features.to_numpy())))

    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return (
        statistics.withColumn("base_failed", failed)
        .withColumn("score", score("features"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold))
        .drop("features")
    )

