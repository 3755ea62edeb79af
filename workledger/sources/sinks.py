"""Writing tables.

Tables are written to a location that is not being read, as Parquet
folders ``{target}/{table}.parquet``.  ``day_entries`` is laid out by
``date``: rows are range-partitioned on ``(date, id)`` first, so a busy day
is spread over several tasks and each task writes few, large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.schema import ALL_TABLES
from workledger.sources.tables import apply_defaults, table_path

PARTITION_COLUMNS = {"day_entries": "date"}


def _normalise(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def write_table(df: DataFrame, target: str, name: str, mode: str = "errorifexists") -> str:
    path = table_path(target, name)
    part = PARTITION_COLUMNS.get(name)
    if part is None:
        df.write.mode(mode).parquet(path)
        return path
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = df.repartitionByRange(partitions, F.col(part), F.col("id")).sortWithinPartitions(part)
    laid_out.write.mode(mode).partitionBy(part).parquet(path)
    return path


def write_tables(db: dict[str, DataFrame], target: str, source: str | None = None, mode: str = "errorifexists") -> None:
    """Write every table of ``db`` below ``target``, never over ``source``."""
    if source is not None and _normalise(source) == _normalise(target):
        raise ValueError("refusing to write tables over the location they are read from")
    for name, df in db.items():
        write_table(df, target, name, mode)


def stored(df: DataFrame, target: str, name: str) -> DataFrame:
    """Write rows of a job's outcome as a new table below ``target`` and read them back from it."""
    path = table_path(target, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_written(spark: SparkSession, target: str, name: str) -> DataFrame:
    """Read a table written by :func:`write_table` back with its declared schema."""
    spec = ALL_TABLES[name]
    df = spark.read.schema(spec.struct).parquet(table_path(target, name))
    return apply_defaults(df, spec)
