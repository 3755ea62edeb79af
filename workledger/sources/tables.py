"""Reading the stored tables with their declared schema.

A table lives at ``{source}/{name}.parquet`` (a file or a folder of files).
Tables are always read with the declared column types; the footers of the
stored files are consulted only to learn which declared columns no file has,
so that those get their declared default instead of NULL.  A column that only
some files have keeps its stored values and is NULL for rows of the others.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column as SparkColumn
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from workledger.schema import ALL_TABLES, CORE_TABLES, TABLES, Table

Db = dict[str, DataFrame]


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def _default_value(col) -> SparkColumn:
    return F.lit(col.default).cast(col.dtype)


def apply_defaults(df: DataFrame, table: str | Table) -> DataFrame:
    """Conform ``df`` to the declared columns of ``table``.

    Declared columns that ``df`` lacks are added with their declared
    default, or NULL when there is none; present columns are cast to the
    declared type and keep their values, so an explicit NULL stays NULL.
    Columns that are not declared are kept after the declared ones.
    """
    spec = ALL_TABLES[table] if isinstance(table, str) else table
    present = set(df.columns)
    declared = []
    for col in spec.columns:
        if col.name in present:
            declared.append(F.col(col.name).cast(col.dtype).alias(col.name))
        else:
            declared.append(_default_value(col).alias(col.name))
    extra = [F.col(c) for c in df.columns if c not in set(spec.column_names)]
    return df.select(*declared, *extra)


def empty_table(spark: SparkSession, table: str | Table) -> DataFrame:
    """The declared columns without rows; the filter tells the planner so, which then drops joins with the table."""
    spec = ALL_TABLES[table] if isinstance(table, str) else table
    return spark.createDataFrame([], spec.struct).where(F.lit(False))


def _stored_columns(spark: SparkSession, path: str) -> set[str] | None:
    """The columns that any file of a table has, or None for an absent table."""
    try:
        found = spark.read.parquet(path)
        if len(found.inputFiles()) > 1:  # files may differ in their columns
            found = spark.read.option("mergeSchema", "true").parquet(path)
        return set(found.schema.fieldNames())
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _read(spark: SparkSession, source: str, name: str, stored: set[str] | None) -> DataFrame:
    spec = ALL_TABLES[name]
    if stored is None:
        return empty_table(spark, spec)
    fields = [f for f in spec.struct.fields if f.name in stored]
    return apply_defaults(spark.read.schema(T.StructType(fields)).parquet(table_path(source, name)), spec)


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read one table with its declared schema; an absent table is empty."""
    return _read(spark, source, name, _stored_columns(spark, table_path(source, name)))


def load_stored(spark: SparkSession, source: str) -> Db:
    """The core tables, and of the other declared ones those present at ``source``; without the command log."""
    columns = {name: _stored_columns(spark, table_path(source, name)) for name in TABLES}
    return {name: _read(spark, source, name, stored) for name, stored in columns.items() if name in CORE_TABLES or stored is not None}


def load_tables(spark: SparkSession, source: str, names=None) -> Db:
    """Load the named tables (default: all declared tables and the command log)."""
    names = list(ALL_TABLES) if names is None else list(names)
    return {name: read_table(spark, source, name) for name in names}


def load_core(spark: SparkSession, source: str, extra=()) -> Db:
    return load_tables(spark, source, list(CORE_TABLES) + list(extra))


def table_row_counts(db: Db) -> DataFrame:
    """One row per table: ``table_name`` and ``rows``, its stored row count.

    The counts are computed by Spark as one union of per-table global
    aggregates, so every table is scanned in parallel in a single job.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name, df in db.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "Db",
    "TABLES",
    "apply_defaults",
    "empty_table",
    "load_core",
    "load_stored",
    "load_tables",
    "read_table",
    "table_path",
    "table_row_counts",
]
