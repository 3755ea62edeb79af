"""Finding credentials in every version of every document, each text once.

A text is known by its SHA-256, its *blob*.  The ledger is a Parquet folder
with one row per blob and rule that has been scanned, findings included.  A run
scans only the pairs of blob and rule that the ledger lacks, appends them, and
joins the findings back to every document that holds the blob.  A rule's
version is a hash of its definition, so a changed rule runs over all blobs
again while the others don't.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from workledger.session import materialize, new_scratch_dir

LEDGER = "blob binary, rule string, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern whose matches count if ``group`` is at least ``least`` characters long.

    Matches that are too short are dropped and not retried.  ``hints`` are
    lower-case strings of which a text with a match has at least one.
    """

    kind: str
    pattern: str
    group: int
    least: int
    hints: tuple[str, ...] = ()

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr((self.pattern, self.group, self.least)).encode()).hexdigest()[:12]}"


# ASCII keeps (?i) from matching letters such as the long s or the Kelvin sign.
RULES = (
    Rule("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, ("passw", "secret", "token", "api")),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20, ("akia",)),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def find_spans(text: str, pattern: re.Pattern, rule: Rule) -> list[dict]:
    """Start and end of the rule's matches, in code points."""
    return [
        {"start": m.start(), "end": m.end()}
        for m in pattern.finditer(text)
        if m.end(rule.group) - m.start(rule.group) >= rule.least
    ]


def _scan(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """Ledger rows of the columns blob, text and missing (versions of the rules to run)."""
    schema = StructType.fromDDL(LEDGER)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compiled = {r.version: (re.compile(r.pattern), r) for r in rules}
        for batch in batches:
            rows = []
            for blob, text, missing in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                lower = text.lower()
                for version in missing:
                    pattern, rule = compiled[version]
                    possible = not rule.hints or any(h in lower for h in rule.hints)
                    rows.append((blob, version, find_spans(text, pattern, rule) if possible else []))
            columns = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(columns, arrow, strict=True)], schema=arrow)

    return texts.select("blob", "text", "missing").mapInArrow(run, schema)


def scan_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: start, place of the kind in ``rules``, kind, end.

    ``ledger`` names a folder on shared storage that is kept between runs;
    without one the run starts from nothing.  Spans are in order of start,
    then of the rules.  A null text counts as empty; each repeated row gets a
    row of its own.
    """
    spark = docs.sparkSession
    ledger = ledger or new_scratch_dir(spark, "secret-ledger")
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(ledger)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    versions = materialize(texts.select("doc_id", "blob"), "document-blobs")

    wanted = F.array(*(F.lit(r.version) for r in rules))
    seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    unseen = (
        versions.groupBy("blob").agg(F.min("doc_id").alias("doc_id"))
        .join(seen, "blob", "left")
        .select("blob", "doc_id", F.array_except(wanted, F.coalesce("seen", F.array())).alias("missing"))
        .where(F.size("missing") > 0)
    )
    # Written first, so that Spark knows its size: after a small update the texts need no shuffle.
    unseen = materialize(unseen, "unseen-blobs")
    one_each = texts.alias("t").join(
        unseen.alias("u"), F.col("t.doc_id").eqNullSafe(F.col("u.doc_id")) & (F.col("t.blob") == F.col("u.blob"))
    )
    _scan(one_each.select("u.blob", "text", "missing"), rules).write.mode("append").parquet(ledger)
    return _by_document(versions, spark.read.schema(LEDGER).parquet(ledger), rules)


def _by_document(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    place = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.version), F.struct(F.lit(i).alias("place"), F.lit(r.kind).alias("kind")))))
    found = (
        ledger.where(F.col("rule").isin([r.version for r in rules]) & (F.size("spans") > 0))
        .select("blob", place[F.col("rule")].alias("r"), F.explode("spans").alias("s"))
        .select("blob", F.struct("s.start", "r.place", "r.kind", "s.end").alias("span"))
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set("span")).alias("spans"))  # a set, as repeated rows may have been scanned twice
    )
    return versions.join(found, "blob", "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


@F.pandas_udf(StringType())
def redact(texts: pd.Series, spans: pd.Series) -> pd.Series:
    """The texts with every span replaced by ``[secret]``; spans that overlap or touch become one."""

    def cut(text: str | None, found) -> str | None:
        if text is None or not len(found):
            return text
        kept, at = [], None
        for span in found:
            if at is None or span["start"] > at:
                kept.append(text[at or 0 : span["start"]])
                at = span["end"]
            at = max(at, span["end"])
        return "[secret]".join([*kept, text[at:]])

    return pd.Series([cut(t, s) for t, s in zip(texts, spans, strict=True)], dtype=object)
