"""Integrity checks as data-quality jobs.

Parquet tables enforce no keys or constraints, so the rules of the declared
schema become jobs that report violations instead of refusing rows.  Every
check returns one row per violation:

    table_name, column_name, rule, row_id, value

with ``rule`` one of ``not_null``, ``unique``, ``foreign_key``, ``enum``,
``length``.  Repeated stored rows give repeated violations.  Clean data
gives no rows.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.schema import TABLES
from workledger.session import checkpoint_root, materialize

Db = dict[str, DataFrame]

PARALLEL_WRITES = 4

def _violation(table: str, column: str | SparkColumn, rule: str, row_id: SparkColumn, value: SparkColumn):
    col_name = F.lit(column) if isinstance(column, str) else column
    return [
        F.lit(table).alias("table_name"),
        col_name.alias("column_name"),
        F.lit(rule).alias("rule"),
        row_id.cast("long").alias("row_id"),
        value.cast("string").alias("value"),
    ]


def _union(spark: SparkSession, parts: list[DataFrame]) -> DataFrame:
    if not parts:
        return spark.createDataFrame(
            [], "table_name string, column_name string, rule string, row_id bigint, value string"
        )
    return reduce(DataFrame.unionByName, parts)


def _spark(db: Db) -> SparkSession:
    return next(iter(db.values())).sparkSession


def _checked_tables(db: Db):
    return [(name, TABLES[name], df) for name, df in db.items() if name in TABLES]


def check_not_null(db: Db) -> DataFrame:
    """NULLs in required columns (every id included); one scan per table."""
    parts = []
    for name, spec, df in _checked_tables(db):
        required = [c.name for c in spec.columns if c.required]
        if not required:
            continue
        flagged = F.filter(
            F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required]), lambda x: x.isNotNull()
        )
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in required])
        parts.append(
            df.where(any_null)
            .select(F.col("id"), F.explode(flagged).alias("_column"))
            .select(*_violation(name, F.col("_column"), "not_null", F.col("id"), F.lit(None)))
        )
    return _union(_spark(db), parts)


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def check_unique(db: Db) -> DataFrame:
    """Every row whose non-NULL key value occurs more than once in its table.

    Keys of one type are stacked over all tables and counted together, partly
    before the shuffle, so a value stored a huge number of times is a few rows there.
    The repeated values are written first: only with their size known can the
    keys be searched for them without another shuffle.
    """
    keys: dict[str, list[DataFrame]] = {}
    for name, spec, df in _checked_tables(db):
        for col in (c for c in spec.columns if c.unique):
            key = [F.lit(name).alias("table_name"), F.lit(col.name).alias("column_name")]
            row = [F.col("id").alias("row_id"), F.col(col.name).alias("value")]
            keys.setdefault(col.dtype.simpleString(), []).append(df.where(F.col(col.name).isNotNull()).select(*key, *row))
    found = []
    for stacked in map(_stacked, keys.values()):
        group = ["table_name", "column_name", "value"]
        repeated = stacked.groupBy(*group).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
        rows = stacked.join(materialize(repeated, "repeated-keys"), group, "left_semi")
        found.append(rows.select("table_name", "column_name", F.lit("unique").alias("rule"), "row_id", F.col("value").cast("string").alias("value")))
    return _stacked(found) if found else _union(_spark(db), [])


def check_foreign_keys(db: Db) -> DataFrame:
    """Non-NULL references without a parent row; an absent parent table is empty.

    All references of a table are read in one scan and stacked over the tables.
    Their distinct values are compared with the parents' ids in one join, and the
    missing ones, written first as in :func:`check_unique`, are searched in a second scan.
    """
    references = []
    for name, spec, df in _checked_tables(db):
        columns = [c for c in spec.columns if c.references]
        if columns:
            each = [F.struct(F.lit(c.name).alias("column_name"), F.lit(c.references).alias("parent"), F.col(c.name).alias("value")) for c in columns]
            rows = df.select("id", F.explode(F.array(*each)).alias("_r")).where("_r.value is not null")
            references.append(rows.select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"), "_r.*"))
    if not references:
        return _union(_spark(db), [])
    stacked = _stacked(references)
    parents = {c.references for _, spec, _ in _checked_tables(db) for c in spec.columns if c.references} & set(db)
    missing = stacked.select("parent", "value").distinct()
    if parents:
        ids = _stacked([db[name].select(F.lit(name).alias("parent"), F.col("id").alias("value")) for name in sorted(parents)])
        missing = missing.join(ids, ["parent", "value"], "left_anti")
    orphans = stacked.join(materialize(missing, "missing-parents"), ["parent", "value"], "left_semi")
    return orphans.select("table_name", "column_name", F.lit("foreign_key").alias("rule"), "row_id", F.col("value").cast("string").alias("value"))


def check_enums(db: Db) -> DataFrame:
    """Non-NULL values outside their enumeration; the comparison is exact."""
    parts = []
    for name, spec, df in _checked_tables(db):
        for col in spec.columns:
            if col.enum is None:
                continue
            bad = F.col(col.name).isNotNull() & ~F.col(col.name).isin(list(col.enum))
            parts.append(df.where(bad).select(*_violation(name, col.name, "enum", F.col("id"), F.col(col.name))))
    return _union(_spark(db), parts)


def check_lengths(db: Db) -> DataFrame:
    """Strings longer than their limit in characters.

    Excess made only of trailing ASCII spaces is allowed, as a database
    storing the value would drop it.
    """
    parts = []
    for name, spec, df in _checked_tables(db):
        bounded = [c for c in spec.columns if c.max_length is not None]
        for col in bounded:
            too_long = F.length(F.rtrim(F.col(col.name))) > col.max_length
            parts.append(
                df.where(too_long).select(*_violation(name, col.name, "length", F.col("id"), F.col(col.name)))
            )
    return _union(_spark(db), parts)


CHECKS = {
    "not_null": check_not_null,
    "unique": check_unique,
    "foreign_key": check_foreign_keys,
    "enum": check_enums,
    "length": check_lengths,
}


def all_violations(db: Db) -> DataFrame:
    return reduce(DataFrame.unionByName, [check(db) for check in CHECKS.values()])


def quarantined_ids(violations: DataFrame) -> DataFrame:
    """Per table and id value: the sorted distinct rules its rows violate."""
    return violations.groupBy("table_name", "row_id").agg(F.array_sort(F.collect_set("rule")).alias("rules"))


def split_table(df: DataFrame, table: str, bad: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean rows and quarantined rows (with their rules) of one table.

    A row is quarantined when its id value has a violation; rows sharing a
    repeated id all violate uniqueness, and rows with a NULL id all share
    the NULL group.  The join is null-safe so that group is matched.
    """
    ids = bad.where(F.col("table_name") == table).select(F.col("row_id").alias("_bad_id"), "rules")
    on = F.col("id").eqNullSafe(F.col("_bad_id"))
    clean = df.join(ids, on, "left_anti")
    quarantined = df.join(ids, on, "inner").drop("_bad_id")
    return clean, quarantined


def validate_and_quarantine(spark: SparkSession, db: Db, target: str) -> DataFrame:
    """Run every check, write clean and quarantined rows, summarise what was quarantined.

    Writes ``{target}/clean/{table}.parquet`` and
    ``{target}/quarantine/{table}.parquet`` (the table's columns plus
    ``rules``); clean plus quarantined rows equal the input.  The returned
    summary is read back from the written quarantine: one row per table and
    id value with the rules and the number of quarantined rows.
    """
    target = target.rstrip("/")
    checkpoint_root(spark)
    bad = materialize(quarantined_ids(all_violations(db)), "violations")
    tables = _checked_tables(db)

    def split_and_write(item):
        name, _spec, df = item
        clean, quarantined = split_table(df, name, bad)
        clean.write.mode("overwrite").parquet(f"{target}/clean/{name}.parquet")
        quarantined.write.mode("overwrite").parquet(f"{target}/quarantine/{name}.parquet")

    # The tables are independent jobs; a few run at once to keep executors busy.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(split_and_write, tables))
    summaries = [
        spark.read.parquet(f"{target}/quarantine/{name}.parquet")
        .groupBy(F.col("id").alias("row_id"), "rules")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table_name"), "row_id", "rules", "rows")
        for name, _spec, _df in tables
    ]
    return reduce(DataFrame.unionByName, summaries)
