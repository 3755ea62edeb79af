"""Removing passages of words that an earlier document, or the same one, has said before.

1. Documents are packed into *shards* of a few megabytes, one row each.
2. Every text falls into runs of windows (``recurring``).  Equal runs of a shard
   count once, and one shuffle confirms those that recur and finds where each
   one starts first.  Where runs share a key but differ, their windows are
   compared one by one.
3. Each shard gets the confirmed passages that it has in it and compiles them to
   an Aho-Corasick automaton.  All its documents stream through the automaton,
   which finds every occurrence; those after the first one go.

A passage in a third of all documents is thus one row per shard, not one per
document, and no document meets passages that it cannot contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from workledger.llm.recurring import runs, window_hashes
from workledger.llm.texts import slices
from workledger.session import materialize

# Where a run lies in its shard, in one number: document, start, whether the shard has it again, and windows.
_AGAIN = 1 << 7
_SIZE = _AGAIN - 1


def _word_numbers(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _schema(docs: DataFrame, columns: str) -> StructType:
    """``doc_id`` as in ``docs``, and ``columns``."""
    return StructType([docs.schema["doc_id"], *StructType.fromDDL(columns).fields])


def _shards(docs: DataFrame) -> DataFrame:
    """Rows of a few megabytes of text: the ``ids``, and the texts compressed with the places where they end."""
    ids = StructField("ids", ArrayType(docs.schema["doc_id"].dataType))
    schema = StructType([ids, *StructType.fromDDL("shard long, ends array<long>, packed binary").fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, rows=len(batch)):
                texts = [text.encode() for text in part.column(1).to_pylist()]
                ends = np.cumsum([len(text) for text in texts]).tolist()
                row = {"ids": part.column(0).to_pylist(), "shard": shard, "ends": ends, "packed": zstandard.compress(b"".join(texts), 3)}
                yield pa.RecordBatch.from_pylist([row], schema=arrow)
                shard += 1

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def _texts(row: dict) -> list[bytes]:
    data = zstandard.decompress(row["packed"])
    return [data[start:end] for start, end in zip([0, *row["ends"]], row["ends"])]


def _map_shards(shards: DataFrame, schema: StructType, work) -> DataFrame:
    """Any number of rows from each shard, as columns in the order of ``schema``."""
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                made = work(batch.slice(i, 1).to_pylist()[0])
                yield pa.RecordBatch.from_arrays([pa.array(x, type=f.type) for x, f in zip(made, arrow, strict=True)], schema=arrow)

    return shards.mapInArrow(run, schema)


def _runs(docs: DataFrame, shards: DataFrame, window: int) -> DataFrame:
    """The different runs of each shard, with the first place of each."""

    def work(row: dict) -> tuple:
        ids = row["ids"]
        # A document without an id has no words here.
        numbers = [_word_numbers(text if doc_id is not None else b"") for doc_id, text in zip(ids, _texts(row))]
        found = runs(np.concatenate(numbers), np.cumsum([len(n) for n in numbers]), window, window // 2)
        ranks = {doc_id: rank for rank, doc_id in enumerate(sorted({i for i in ids if i is not None}))}
        rank = np.array([ranks.get(doc_id, -1) for doc_id in ids], np.int64)[found["text"]]
        key, body, start = found["key"], found["body"], found["start"]
        order = np.lexsort((start, rank, body, key))
        new = np.ones(len(order) + 1, bool)
        new[1:-1] = (key[order][1:] != key[order][:-1]) | (body[order][1:] != body[order][:-1])
        first, last = order[np.flatnonzero(new[:-1])], order[np.flatnonzero(new[1:])]
        again = (rank[first] != rank[last]) | (start[first] != start[last])
        place = found["text"][first] << 40 | start[first] << 8 | again * _AGAIN | found["size"][first]
        return [ids[i] for i in found["text"][first]], np.full(len(first), row["shard"]), key[first], body[first], place

    return _map_shards(shards, _schema(docs, "shard long, key long, body long, place long"), work)


def _start(place: str = "place"):
    return F.shiftright(place, 8).bitwiseAND(0xFFFFFFFF)


def _windows(docs: DataFrame, shards: DataFrame, compared: DataFrame, window: int) -> DataFrame:
    """Each window of the runs in ``compared``, as two hashes."""

    def work(row: dict) -> tuple:
        texts, places = _texts(row), np.array(row["places"], np.int64)
        found = []
        for text in np.unique(places >> 40).tolist():
            whole, other = window_hashes(_word_numbers(texts[text]), (window, window - 1))
            own = places[places >> 40 == text]
            starts = np.unique(np.concatenate([np.arange(size) + start for start, size in zip(own >> 8 & 0xFFFFFFFF, own & _SIZE)]))
            found.append((np.full(len(starts), text), starts, whole[starts].view(np.int64), other[starts].view(np.int64)))
        text, start, whole, other = map(np.concatenate, zip(*found))
        return [row["ids"][i] for i in text], np.full(len(text), row["shard"]), whole, other, text << 40 | start << 8 | 1

    places = compared.groupBy("shard").agg(F.collect_list("place").alias("places"))
    return _map_shards(shards.join(places, "shard"), _schema(docs, "shard long, key long, body long, place long"), work)


def recurring_passages(docs: DataFrame, shards: DataFrame, window: int) -> DataFrame:
    """For each ``shard`` the ``place`` of every passage to look for, and where it starts first: ``first.doc_id``, ``first.start``."""
    here = F.struct("doc_id", _start().alias("start"))
    equal = Window.partitionBy("key", "body").orderBy("doc_id", _start())
    alike = Window.partitionBy("key")
    found = _runs(docs, shards, window).withColumn("first", F.first(here).over(equal))
    found = found.withColumn("differ", F.min("body").over(alike) != F.max("body").over(alike))
    later = F.col("first") < here
    again = F.col("place").bitwiseAND(_AGAIN) > 0
    found = materialize(found.where(later | again | F.col("differ")), "recurring-runs")
    # Windows of a run that came before are found with it, so only the first of equal runs has to be compared.
    windows = _windows(docs, shards, found.where(F.col("differ") & ~later), window).withColumn("first", F.first(here).over(equal))
    columns = ("shard", "place", "first")
    return found.where(later | again).select(*columns).union(windows.where(later).select(*columns))


def _automaton(texts: list[tuple], passages: list[dict], window: int) -> ahocorasick.Automaton:
    """Finds passages, given by their places in ``texts``; each yields its length and first place."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for passage in passages:
        place, first = passage["place"], (passage["first"]["doc_id"], passage["first"]["start"])
        start, size = place >> 8 & 0xFFFFFFFF, (place & _SIZE) + window - 1
        words = texts[place >> 40][start : start + size]
        known = automaton.get(words, None)
        automaton.add_word(words, min(known, (size, first)) if known else (size, first))
    automaton.make_automaton()
    return automaton


def remove_repeated_passages(docs: DataFrame, words: int = 20) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and the ``kept`` words of each document, joined by single spaces.

    A word goes if it lies in ``words`` consecutive words (at most 127) of its
    document that also start earlier: in a document with a smaller id, or before
    in the same one.  Null and empty texts have no words.  A text longer than a
    shard is a shard of its own.
    Rows without an id stay whole and repeat nothing.  Rows that share an id are
    copies of one document: none repeats another, and they lose the same places.
    """
    shards = materialize(_shards(docs), "shards-of-texts")
    passages = recurring_passages(docs, shards, words).groupBy("shard").agg(F.collect_list(F.struct("place", "first")).alias("passages"))

    def work(row: dict) -> tuple:
        split, numbers = [text.split() for text in _texts(row)], {}
        texts = [tuple([numbers.setdefault(word, len(numbers)) for word in text]) for text in split]
        automaton = _automaton(texts, row["passages"], words) if row["passages"] else None
        removed, kept = [], []
        for doc_id, own, text in zip(row["ids"], split, texts):
            change = np.zeros(len(text) + 1, np.int64)
            if automaton and doc_id is not None and len(text) >= words:
                for last, (size, first) in automaton.iter(text):
                    if first < (doc_id, last + 1 - size):
                        change[last + 1 - size] += 1
                        change[last + 1] -= 1
            gone = np.cumsum(change[:-1]) > 0
            removed.append(int(gone.sum()))
            kept.append(b" ".join([word for word, out in zip(own, gone.tolist()) if not out]).decode())
        return row["ids"], [len(text) for text in texts], removed, kept

    return _map_shards(shards.join(passages, "shard", "left"), _schema(docs, "n_words long, n_removed long, kept string"), work)
