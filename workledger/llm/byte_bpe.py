"""Byte-level BPE encoding and decoding of whole documents.

Texts are split into pieces by ``pretokens``; each distinct piece is merged
once per worker process and then found in a cache.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from workledger.llm.pretokens import split_texts
from workledger.llm.texts import map_texts

CACHED_PIECES = 200_000
CHARACTERS_AT_ONCE = 500_000

_caches: dict[str, dict[str, bytes]] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a file of base64 tokens and ranks."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one piece: neighbours with the lowest rank are joined first, the leftmost on a tie."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > 100:
        return _merge_long(piece, ranks)
    rank, none = ranks.get, len(ranks) + 1
    cuts = list(range(len(piece) + 1))
    pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (lowest := min(pairs)) < none:
        i = pairs.index(lowest)
        del cuts[i + 1], pairs[i]
        if i < len(pairs):
            pairs[i] = rank(piece[cuts[i] : cuts[i + 2]], none)
        if i:
            pairs[i - 1] = rank(piece[cuts[i - 1] : cuts[i + 1]], none)
    return [ranks[piece[a:b]] for a, b in zip(cuts, cuts[1:])]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap, whose time doesn't grow with the square of the length."""
    parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
    after = list(range(1, len(parts) + 1))
    before = list(range(-1, len(parts) - 1))
    heap = [(ranks[pair], i, pair) for i in range(len(parts) - 1) if (pair := piece[i : i + 2]) in ranks]
    heapq.heapify(heap)
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if parts[i] is None or j == len(parts) or len(parts[i]) + len(parts[j]) != len(pair):
            continue  # one of the two has been joined with another since
        parts[i], parts[j] = pair, None
        after[i] = k = after[j]
        if k < len(parts):
            before[k] = i
            if (pair := parts[i] + parts[k]) in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))
        h = before[i]
        if h >= 0 and (pair := parts[h] + parts[i]) in ranks:
            heapq.heappush(heap, (ranks[pair], h, pair))
    return [ranks[p] for p in parts if p is not None]


def _in_groups(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts of about ``CHARACTERS_AT_ONCE`` together; a longer text is a group of its own."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > CHARACTERS_AT_ONCE:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _encoder(ranks: dict[bytes, int], path: str) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """A function that yields the ids of each text."""
    cache = _caches.setdefault(path, {})

    def ids_of(pieces: list[str]) -> np.ndarray:
        if len(cache) > CACHED_PIECES:
            cache.clear()
        for piece in set(pieces).difference(cache):
            cache[piece] = np.array(merge(piece.encode(), ranks), np.int32).tobytes()
        return np.frombuffer(b"".join(map(cache.__getitem__, pieces)), np.int32)

    def work(texts: list[str]) -> Iterator[np.ndarray]:
        for group in _in_groups(texts):
            yield from map(ids_of, split_texts(group))

    return work


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``offsets`` of every whole text.

    ``path`` names a rank file that the driver can read; executors get its
    content by broadcast.  ``offsets[i]`` is the byte at which token i starts
    in the UTF-8 text, so any range of tokens can be cut out of the text.
    Null and empty texts give empty arrays; repeated rows each get a row.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def start():
        ranks = known.value
        ids_of_texts = _encoder(ranks, path)
        length = np.zeros(max(ranks.values()) + 1, np.int32)
        length[list(ranks.values())] = [len(t) for t in ranks]

        def work(texts: list[str]):
            for ids in ids_of_texts(texts):
                ends = np.cumsum(length[ids], dtype=np.int32)
                yield ids, ends - length[ids]

        return work

    return map_texts(docs, "ids array<int>, offsets array<int>", start)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of every whole text.

    Each text is encoded and its ids decoded again in one step, so that
    neither ids nor decoded bytes leave the Python worker.  The digests are of
    the ids as little-endian unsigned 32-bit integers and of the decoded bytes.
    """
    known = docs.sparkSession.sparkContext.broadcast(read_ranks(path))

    def start():
        ids_of_texts = _encoder(known.value, path)
        tokens = {rank: token for token, rank in known.value.items()}

        def work(texts: list[str]):
            for ids in ids_of_texts(texts):
                decoded = hashlib.sha256()
                for at in range(0, len(ids), CHARACTERS_AT_ONCE):
                    decoded.update(b"".join(map(tokens.__getitem__, ids[at : at + CHARACTERS_AT_ONCE].tolist())))
                yield len(ids), hashlib.sha256(ids.astype("<u4", copy=False)).hexdigest(), decoded.hexdigest()

        return work

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def decode(ids: Column, path: str) -> Column:
    """The bytes that a column of id arrays stands for."""
    tokens = {rank: token for token, rank in read_ranks(path).items()}

    @F.pandas_udf(BinaryType())
    def text_bytes(rows: pd.Series) -> pd.Series:
        return pd.Series([b"".join(map(tokens.__getitem__, row.tolist())) for row in rows], dtype=object)

    return text_bytes(ids)


@F.pandas_udf(BinaryType())
def packed(rows: pd.Series) -> pd.Series:
    """Id arrays as little-endian unsigned 32-bit integers."""
    return pd.Series([row.astype("<u4").tobytes() for row in rows], dtype=object)
