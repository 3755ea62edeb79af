"""Cutting out what a corpus has said before: words or bytes of repeated windows.

Texts fall into runs of windows (``recurring``).  One shuffle by key finds runs
that recur in whole; only where runs share a key but differ are their windows
compared one by one.  Texts are compressed before they are joined with results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from workledger.llm.recurring import flank_size, runs, window_hashes
from workledger.llm.texts import ROWS_AT_ONCE, map_texts
from workledger.session import materialize

# Narrow rows, as there is one for every few units of text: ``flanks`` has both, ``place`` the start of a run, SURE if
# it surely repeats, and in seven bits each the way to its gram and its size.  The body is whole: all runs at the edge of
# a shared passage have one key, and with millions of them a shorter hash would take different ones for equal.
RUNS = "key long, body long, flanks int, place long"
SURE = 1 << 15


@dataclass(frozen=True)
class Units:
    """What a text consists of: ``numbers_of`` hashes its parts; a window has ``window`` of them."""

    numbers_of: Callable[[bytes], np.ndarray]
    window: int  # at most 127
    gram: int
    within_document: bool  # whether an earlier place in the same document counts


def _map_rows(rows: DataFrame, columns: str, work: Callable[[pa.RecordBatch], dict | None]) -> DataFrame:
    """``doc_id`` and ``columns`` from small batches of rows, any number of rows from each."""
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_AT_ONCE):
                if made := work(batch.slice(at, ROWS_AT_ONCE)):
                    yield pa.RecordBatch.from_arrays([pa.array(made[f.name], type=f.type) for f in arrow], schema=arrow)

    return rows.mapInArrow(run, schema)


def _later(doc: np.ndarray, start: np.ndarray, *same: np.ndarray) -> np.ndarray:
    """Rows that equal one of another document with a smaller id in ``same``."""
    order = np.lexsort((start, doc, *same))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for column in same:
        new[1:] |= column[order][1:] != column[order][:-1]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    return order[doc[order] != doc[first]]


def _runs(docs: DataFrame, units: Units) -> DataFrame:
    """The runs of all texts.

    Of equal runs in one batch only those of the first document have need of the
    others.  The rest surely repeat.  They are marked and get a key of their
    own, so that a passage in a third of all texts fills no partition.
    """

    def work(batch: pa.RecordBatch) -> dict | None:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        numbers = [units.numbers_of(text.encode()) for text in batch.column(1).to_pylist()]
        found = runs(np.concatenate(numbers), np.cumsum([len(n) for n in numbers]), units.window, units.gram)
        doc, start, key = ids[found["text"]], found["start"], found["key"]
        place = start << 16 | found["gram"] << 7 | found["size"]
        later = _later(doc, start, found["body"], key)
        place[later] |= SURE
        key[later] = (doc[later].astype(np.int64) << 20) ^ start[later]
        flanks = (found["left"] << 16 | found["right"]).astype(np.uint32).view(np.int32)
        return {"doc_id": doc, "key": key, "body": found["body"], "flanks": flanks, "place": place}

    return _map_rows(docs.where("doc_id is not null and text <> ''"), RUNS, work)


def _judge_runs(found: DataFrame, units: Units) -> DataFrame:
    """Runs that repeat (``open`` false) or share a key with different runs (``open`` true), as lists by document."""
    by_key = Window.partitionBy("key")
    sure = F.col("place").bitwiseAND(SURE) > 0
    shared = found.withColumn("n", F.count("*").over(by_key)).where((F.col("n") > 1) | sure).drop("n")
    equal = Window.partitionBy("key", "body").orderBy("doc_id", "place")
    shared = shared.withColumn("first_id", F.first("doc_id").over(equal)).withColumn("first", F.first("place").over(equal))
    for side, part in (("left", F.shiftright("flanks", 16)), ("right", F.col("flanks"))):
        alike = Window.partitionBy("key", part.bitwiseAND(0xFFFF))
        shared = shared.withColumn(side, F.min("body").over(alike) != F.max("body").over(alike))
    repeats = F.col("first_id") < F.col("doc_id")
    if units.within_document:
        repeats |= F.col("first") < F.col("place")
    shared = shared.withColumn("repeats", sure | repeats)
    start, gram, size = F.shiftright("place", 16), F.shiftright("place", 7).bitwiseAND(127), F.col("place").bitwiseAND(127)
    # A window that is equal to one of another run has a flank in whole that both share.
    side = flank_size(units.window, units.gram)
    skipped = F.when(F.col("repeats") | F.col("left"), 0).otherwise(F.greatest(F.lit(0), gram + units.gram + side - units.window))
    stop = F.when(F.col("repeats") | F.col("right"), size).otherwise(F.least(size, gram - side + 1))
    run = F.struct(
        (start + skipped).cast("int").alias("start"), (stop - skipped).cast("int").alias("size"), (~F.col("repeats")).alias("open")
    )
    return shared.where("repeats or left or right").where(stop > skipped).groupBy("doc_id").agg(F.collect_list(run).alias("runs"))


def _open_windows(texts: DataFrame, judged: DataFrame, units: Units) -> DataFrame:
    """A hash of each window in an open run, and its place: its start and more bits of its hash.

    As with runs, windows that surely repeat are marked, by a negative place.
    """

    def work(batch: pa.RecordBatch) -> dict | None:
        parts = []
        unpack = zstandard.ZstdDecompressor().decompress
        for i, (packed, begins, sizes) in enumerate(zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)):
            whole, other = window_hashes(units.numbers_of(unpack(packed)), (units.window, units.window - 1))
            at = np.unique(np.concatenate([np.arange(b, b + n) for b, n in zip(begins, sizes)]))
            parts.append((np.full(len(at), i), at, whole[at], other[at]))
        if not parts:
            return None
        row, start, whole, other = map(np.concatenate, zip(*parts))
        doc = batch.column(0).to_numpy(zero_copy_only=False)[row]
        key, check = whole.view(np.int64), (other >> np.uint64(33)).astype(np.int64)
        later = _later(doc, start, check, key)
        place = check << 32 | start
        place[later] = ~start[later]
        key[later] = (doc[later].astype(np.int64) << 20) ^ start[later]
        return {"doc_id": doc, "hash": key, "place": place}

    runs_of = F.filter("runs", lambda r: r["open"])
    with_open = judged.select("doc_id", runs_of["start"].alias("begins"), runs_of["size"].alias("sizes")).where(F.size("begins") > 0)
    return _map_rows(texts.join(with_open, "doc_id"), "hash long, place long", work)


def find_repeats(docs: DataFrame, units: Units) -> tuple[DataFrame, DataFrame]:
    """The compressed texts, and for each document with repeats the ``begins`` and ``sizes`` of runs of repeated windows.

    A window repeats if an equal one starts in a document with a smaller id
    or, if ``within_document`` is set, earlier in the same one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pack = lambda: lambda texts: ((zstandard.compress(t.encode(), 3),) for t in texts)
    texts = map_texts(docs, "packed binary", pack)
    judged = materialize(_judge_runs(_runs(docs, units), units), "recurring-runs")
    windows = _open_windows(texts, judged, units).withColumn("check", F.shiftright("place", 32))
    equal = Window.partitionBy("hash", "check").orderBy("doc_id", "place")
    earlier = F.first("doc_id").over(equal) < F.col("doc_id")
    if units.within_document:
        earlier |= F.first("place").over(equal) < F.col("place")
    windows = windows.withColumn("repeats", earlier).where("repeats or place < 0")
    start = F.when(F.col("place") < 0, F.bitwise_not("place")).otherwise(F.col("place").bitwiseAND(0xFFFFFFFF)).cast("int")
    single = windows.groupBy("doc_id").agg(F.collect_list(start).alias("singles"))
    sure = F.filter("runs", lambda r: ~r["open"])
    whole = judged.select("doc_id", sure["start"].alias("begins"), sure["size"].alias("sizes"))
    ranges = whole.join(single, "doc_id", "full").select(
        "doc_id",
        F.concat(F.coalesce("begins", F.array()), F.coalesce("singles", F.array())).alias("begins"),
        F.concat(F.coalesce("sizes", F.array()), F.transform(F.coalesce("singles", F.array()), lambda _: F.lit(1))).alias("sizes"),
    )
    return texts, ranges


def covered(n: int, begins: list[int] | None, sizes: list[int] | None, window: int) -> np.ndarray:
    """Which of n units lie in the windows that start at ``begins`` and the ``sizes`` - 1 places after each."""
    change = np.zeros(n + 1, np.int64)
    if begins:
        np.add.at(change, np.minimum(begins, n), 1)
        np.add.at(change, np.minimum(np.add(begins, sizes) + window - 1, n), -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, units: Units, columns: str, cut: Callable[[bytes, Callable[[int], np.ndarray]], tuple]) -> DataFrame:
    """``doc_id`` and what ``cut`` makes of each text and the mask of its repeated units."""
    texts, ranges = find_repeats(docs, units)
    names = [f.name for f in StructType.fromDDL(columns).fields]

    def work(batch: pa.RecordBatch) -> dict:
        unpack = zstandard.ZstdDecompressor().decompress
        made = [
            cut(unpack(packed), lambda n, b=begins, s=sizes: covered(n, b, s, units.window))
            for packed, begins, sizes in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True)
        ]
        return {"doc_id": batch.column(0)} | dict(zip(names, zip(*made, strict=True), strict=True))

    return _map_rows(texts.join(ranges, "doc_id", "left"), columns, work)
