"""How filters of a corpus interact, whatever order they are applied in.

A document that fails some of n filters survives those subsets of the filters
that hold none of them.  With five filters, the subsets it survives are the
bits of one 32-bit word.  Adding the words up bit by bit gives the survivors of
every subset at once, and from those follows what each filter removes at each
place in each order, without applying any order to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.llm.texts import in_parts, map_texts
from workledger.session import materialize

# A: too few words.  B: too few different words.  C: too many capitals.  D: markup characters.  E: copy of an earlier text.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)
LEAST_WORDS = 100
LEAST_DISTINCT_PERCENT = 80
MOST_CAPITALS_PERCENT = 10
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
PARTS_AT_ONCE = 10_000
# Copies of one text are spread over this many tasks where they meet its first document.
SPREAD = 16


def failed_by_text(text: str) -> int:
    """The filters A to D that a text fails, A as the lowest bit."""
    words, distinct, capitals, markup = 0, set(), 0, False
    for part in in_parts(text):
        data = part.encode()
        found = data.split()
        words += len(found)
        distinct.update(found)
        capitals += len(data) - len(data.translate(None, CAPITALS))
        markup = markup or len(data) != len(data.translate(None, MARKUP))
    return (
        (words < LEAST_WORDS)
        | (100 * len(distinct) < LEAST_DISTINCT_PERCENT * words) << 1
        | (100 * capitals > MOST_CAPITALS_PERCENT * len(text)) << 2
        | markup << 3
    )


def failed_filters(docs: DataFrame, part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and ``failed``, the filters each whole text fails as bits, for every row of ``docs``.

    A null text counts as empty and a null ``part`` as an empty string.  A row
    fails E if a smaller ``doc_id`` has the same text; one without an id
    fails it never.  Repeated rows have the same id, so none is a copy of another.
    """

    def start():
        return lambda texts: ((failed_by_text(t), hashlib.blake2b(t.encode(), digest_size=16).digest()) for t in texts)

    rows = docs.select(F.struct("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part")).alias("doc_id"), "text")
    judged = map_texts(rows, "failed int, digest binary", start).select("doc_id.*", "failed", "digest")
    judged = materialize(judged, "judged-texts")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    first = first.select("digest", "first", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part_of_copies"))
    judged = judged.withColumn("part_of_copies", F.pmod(F.hash("doc_id"), F.lit(SPREAD)))
    copy = F.coalesce(F.col("doc_id") > F.col("first"), F.lit(False)).cast("int") * (1 << FILTERS.index("E"))
    return judged.join(first, ["digest", "part_of_copies"], "left").select("doc_id", "part", (F.col("failed") + copy).alias("failed"))


def survival_word(failed: int) -> int:
    """The subsets of filters that a document survives, subset s as bit s."""
    return sum(1 << s for s in range(SUBSETS) if not s & failed)


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into one of that weight
    and one of twice the weight, until at most two of each weight are left.
    """
    counts = np.zeros(SUBSETS, np.int64)
    weight = 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append(a & b | c & (a ^ b))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        for word in words.tolist():
            counts += weight * (word >> np.arange(SUBSETS) & 1)
        words = np.concatenate(carries) if carries else words[:0]
        weight *= 2
    return counts


def survivors(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """``part`` and, per subset of the filters, how many documents survive it: ``all``, ``good`` and ``toxic`` ones.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``.  A document labelled
    more than once is good or toxic if any of its labels says so.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    word = F.array(*(F.lit(survival_word(f)) for f in range(SUBSETS)))[F.col("failed")]
    rows = judged.join(marks, "doc_id", "left").select("part", word.alias("word"), *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            part = batch.column(0).dictionary_encode()
            number = part.indices.to_numpy()
            word = batch.column(1).to_numpy().astype(np.uint32)
            marked = [np.ones(len(word), bool), *(batch.column(i).to_numpy() == 1 for i in (2, 3))]
            order = np.argsort(number, kind="stable")
            for name, rows in zip(part.dictionary.to_pylist(), np.split(order, np.cumsum(np.bincount(number))[:-1])):
                found = np.stack([positional_counts(word[rows[mark[rows]]]) for mark in marked])
                sums[name] = sums.get(name, 0) + found
            if len(sums) > PARTS_AT_ONCE:
                yield _as_batch(sums)
                sums = {}
        if sums:
            yield _as_batch(sums)

    columns = ("all", "good", "toxic")
    counted = rows.mapInArrow(count, "part string, " + ", ".join(f"`{c}` array<long>" for c in columns))
    total = [F.array(*(F.sum(F.col(c)[s]) for s in range(SUBSETS))).alias(c) for c in columns]
    return counted.groupBy("part").agg(*total)


def _as_batch(sums: dict[str, np.ndarray]) -> pa.RecordBatch:
    counts = [pa.array([s[i] for s in sums.values()], pa.list_(pa.int64())) for i in range(3)]
    return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.string()), *counts], ["part", "all", "good", "toxic"])


def _bits(letters: Column) -> Column:
    """A string of filter letters as a subset."""
    return sum((letters.contains(f).cast("int") * (1 << i) for i, f in enumerate(FILTERS)), F.lit(0))


def _removed_in_all_orders(bit: int) -> Column:
    """What one filter removes, summed over all orders: each subset comes before it in |s|! (n - 1 - |s|)! of them."""
    alive = F.col("all")
    others = [s for s in range(SUBSETS) if not s & bit]
    times = {s: factorial(s.bit_count()) * factorial(len(FILTERS) - 1 - s.bit_count()) for s in others}
    return sum((times[s] * (alive[s] - alive[s | bit]) for s in others), F.lit(0))


def audit(alive: DataFrame) -> DataFrame:
    """What each filter does at each step of each order, one row per part, order and step.

    ``kept`` and ``removed`` count documents after and at the step;
    ``redundant`` ones fail its filter but were gone before; ``unique_fails``
    fail no other filter; ``good_lost`` and ``toxic_lost`` are removed ones
    with that label; ``shapley`` is what the filter removes, summed over all orders.
    """
    orders = F.explode(F.array(*(F.lit("".join(p)) for p in permutations(FILTERS)))).alias("filter_order")
    shares = F.array(*(_removed_in_all_orders(1 << i) for i in range(len(FILTERS)))).alias("shares")
    steps = alive.select("*", shares).select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    before = F.substring("filter_order", F.lit(1), F.col("step") - 1)
    steps = steps.select("*", own.alias("filter"), _bits(own).alias("bit"), _bits(before).alias("before"))
    everything = F.lit(SUBSETS - 1)

    def removed(column: str) -> Column:
        return F.col(column)[F.col("before")] - F.col(column)[F.col("before") + F.col("bit")]

    alive_after = F.col("all")[F.col("before") + F.col("bit")]
    failing = F.col("all")[0] - F.col("all")[F.col("bit")]
    return steps.select(
        "part",
        "filter_order",
        "step",
        alive_after.alias("kept"),
        removed("all").alias("removed"),
        (failing - removed("all")).alias("redundant"),
        (F.col("all")[everything - F.col("bit")] - F.col("all")[everything]).alias("unique_fails"),
        removed("good").alias("good_lost"),
        removed("toxic").alias("toxic_lost"),
        F.element_at("shares", F.instr(F.lit(FILTERS), F.col("filter"))).alias("shapley"),
        "filter",
    )
