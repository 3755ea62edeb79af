"""Running Python over whole texts, one Arrow batch at a time.

A *word* is a run of characters other than the six ASCII white-space
characters, which is what ``bytes.split()`` yields for UTF-8 text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_AT_ONCE = 500
BYTES_AT_ONCE = 4_000_000
SPACES = " \t\n\v\f\r"
_SPACE = re.compile(f"[{SPACES}]")

Rows = Iterable[tuple]


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[[list[str]], Rows]]) -> DataFrame:
    """``doc_id`` and the columns (DDL) that a function makes of each whole text.

    ``start`` is called once per task and returns a function from a list of
    texts to one tuple per text, so caches live as long as the task.  A null
    text counts as empty.  Other columns of ``docs`` are not read.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns).fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in batches:
            for ids, texts in (part.columns for part in slices(batch)):
                made = zip(*work(texts.to_pylist()), strict=True)
                values = [pa.array(x, type=field.type) for x, field in zip(made, list(arrow)[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([ids.cast(arrow.field(0).type), *values], schema=arrow)

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, rows: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of ids and texts: at most ``rows`` rows and about ``BYTES_AT_ONCE`` bytes, but a row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        before = ends[at - 1] if at else 0
        end = min(at + rows, max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right"))))
        yield batch.slice(at, end - at)
        at = end


def in_parts(text: str, characters: int = 1_000_000) -> Iterator[str]:
    """Consecutive parts of a text, cut between words, so that lists of the words of a very long one stay short."""
    start = 0
    while start < len(text):
        cut = _SPACE.search(text, start + characters)
        end = cut.start() if cut else len(text)
        yield text[start:end]
        start = end


def sample_rows(rows: DataFrame, key: str, most: int) -> DataFrame:
    """At most ``most`` rows, the same ones in every run: those whose key hashes lowest."""
    return rows.orderBy(F.xxhash64(key), key).limit(most)
