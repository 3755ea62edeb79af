"""Removing strings of bytes that an earlier document has in it too."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from workledger.llm.repeats import Units, cut_repeats

# A random number for each byte, the same on every machine.
_NUMBERS = np.random.Generator(np.random.PCG64(7)).integers(0, 1 << 64, 256, np.uint64)


def _byte_numbers(text: bytes) -> np.ndarray:
    return _NUMBERS[np.frombuffer(text, np.uint8)]


def _keep_bytes(text: bytes, repeated) -> tuple:
    gone = repeated(len(text))
    spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
    return len(text), int(gone.sum()), spans, np.frombuffer(text, np.uint8)[~gone].tobytes()


def remove_repeated_bytes(docs: DataFrame, size: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept`` bytes of each document.

    A byte of the UTF-8 text goes if it lies in a string of ``size`` bytes that
    also starts in a document with a smaller id.  ``n_spans`` counts the gaps.
    Null texts count as empty.
    Rows without an id stay whole and repeat nothing.  Rows that share an id are
    copies of one document: none repeats another, and they lose the same places.
    """
    units = Units(_byte_numbers, size, max(1, 2 * size // 5), within_document=False)
    return cut_repeats(docs, units, "n_bytes long, n_removed long, n_spans long, kept binary", _keep_bytes)
