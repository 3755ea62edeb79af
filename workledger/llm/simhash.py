"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Fingerprints are linked when they differ in few bits.  To find
those, every distinct fingerprint emits all variants within half that distance:
two fingerprints are near each other exactly when they have a variant in common.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.llm.texts import map_texts
from workledger.operators.components import connected_components
from workledger.session import materialize

BITS = 64
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str, shingle: int = 3, seed: int = 42) -> int:
    """The signed 64-bit fingerprint of a text; one without words has 0.

    A to Z are lower-cased.  A text of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], seed) for a, b in zip(starts[: len(words) - size + 1].tolist(), ends[size - 1 :].tolist())]
    octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in octets.T])
    bits = np.packbits(2 * votes > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every whole text; a null text counts as empty."""
    return map_texts(docs, "fingerprint long", lambda: lambda texts: ((fingerprint(t, shingle),) for t in texts))


def _masks(radius: int) -> list[int]:
    """All 64-bit patterns with at most ``radius`` bits set, as signed numbers."""
    sets = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in sets]


def near_links(prints: DataFrame, most_bits: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``most_bits`` of each other.

    ``most_bits`` is even.  Those that share a variant are all within
    ``most_bits`` of each other, so each is linked to the least of them and no
    pairs are listed.  Such a group has no more members than there are masks.
    """
    if most_bits % 2:
        raise ValueError("most_bits must be even, as each side emits variants within half of it")
    masks = F.explode(F.array(*map(F.lit, _masks(most_bits // 2)))).alias("mask")
    variants = prints.select("fingerprint").distinct().select("fingerprint", masks)
    variants = variants.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("variant"))
    least = F.min("fingerprint").over(Window.partitionBy("variant"))
    links = variants.select(F.col("fingerprint").alias("a"), least.alias("b")).where("a <> b").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= most_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest id that is linked to the document.

    Links join documents whose fingerprints differ in at most ``most_bits``
    bits, over any number of steps.  Each repeated row gets its own row.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(prints, most_bits))
    joined = first.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    joined = materialize(joined, "fingerprint-groups")
    least = joined.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(joined.join(least, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")
