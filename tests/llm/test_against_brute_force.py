"""Every corpus job whose result is exact, against a plain computation of the same result."""

import base64
import collections
import hashlib
import math
import os
import random
import re
import struct
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from workledger.llm import byte_dedup, jobs, personal_data, recurring, substring_dedup

WORD = re.compile("[^\x20\x09-\x0d]+")


def digest(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def by_id(frame) -> dict:
    rows = frame.collect()
    found = {row[0]: tuple(row)[1:] for row in rows}
    assert len(found) == len(rows)
    return found


# Made-up texts of one window each: they differ only at the end, and half of the hash of their runs is equal.
NINETEEN = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen "
ALIKE = [
    (substring_dedup.remove_repeated_passages, substring_dedup._word_numbers, 20, 10, NINETEEN + "43274", NINETEEN + "66384"),
    (byte_dedup.remove_repeated_bytes, byte_dedup._byte_numbers, 50, 20, *(f"This sentence has fifty bytes, its number: {n}" for n in ("0100338", "0280726"))),
]


@pytest.mark.parametrize("partitions", [1, 2])
@pytest.mark.parametrize("remove, numbers_of, window, gram, one, other", ALIKE, ids=["words", "bytes"])
def test_different_runs_with_similar_hashes_stay(spark, remove, numbers_of, window, gram, one, other, partitions):
    numbers = [numbers_of(text.encode()) for text in (one, other)]
    found = recurring.runs(np.concatenate(numbers), np.cumsum([len(n) for n in numbers]), window, gram)
    assert found["key"][0] == found["key"][1]
    assert found["body"][0] >> 32 == found["body"][1] >> 32
    docs = spark.createDataFrame([(1, one), (2, other)], "doc_id long, text string").repartitionByRange(partitions, "doc_id")
    assert [r["n_removed"] for r in remove(docs).collect()] == [0, 0]


def spans_digest(spans: list[tuple], kinds: list[str]) -> tuple:
    spans = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    counts = collections.Counter(s[0] for s in spans)
    return (*[counts[kind] for kind in kinds], digest(",".join(f"{k}:{a}:{b}" for k, a, b in spans)))


@pytest.mark.parametrize("rows", [0, 400])
def test_greatest_inner_products(spark, tmp_path, rows):
    rng = random.Random(3)
    vectors = [(i, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(6)]) for i in range(rows)]
    odd = [(1000, None), (1050, [math.nan] * 6), (1100, [None] * 6), (1151, [math.inf] + [0.0] * 5)] if rows else []
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<float>")
    frame.write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in vectors}
    expected = set()
    for query in range(0, rows, 50):
        scores = sorted((-int(v @ whole[query]), i) for i, v in whole.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    found = jobs.top_neighbours(spark, str(tmp_path)).select("query_id", "rank", "vec_id", "score").collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_a_text_with_thousands_of_addresses(spark):
    """Made-up logs, one of them stored three times: time grows with the number of addresses, not with its square."""
    log = lambda start, n: " ".join(f"host{i} 10.{i >> 16}.{i >> 8 & 255}.{i & 255}" for i in range(start, start + n))
    texts = [log(0, 20_000)] + [log(30_000, 2_000)] * 3 + ["nothing of note"] * 96
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    counts = F.size(F.filter("spans", lambda s: s["kind"] == "ip")), F.size(F.filter("spans", lambda s: s["kind"] == "term"))
    found = by_id(personal_data.mark_personal_data(docs).select("doc_id", *counts))
    assert time.monotonic() - began < 60
    assert found == {0: (20_000, 0)} | dict.fromkeys((1, 2, 3), (2_000, 2_000)) | dict.fromkeys(range(4, 100), (0, 0))
