"""Loading the tables from the relational database over JDBC.

The database keeps ids as integers, times of day as ``TIME``, enumerated
types as enums, money as 8-byte floats and invoice files as bytes.  Spark's
JDBC source reads ``TIME`` as a timestamp on 1970-01-01 and enums as text;
:func:`conform_jdbc` turns each table into the declared schema (ids
``long``, times of day ``int`` seconds since midnight).

Large tables are read in parallel, split into ranges of ``id``; the bounds
come from one ``min``/``max`` query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from workledger.functions.columns import seconds_of_day
from workledger.schema import ALL_TABLES, TABLES
from workledger.sources.tables import apply_defaults, empty_table


def conform_jdbc(df: DataFrame, table: str) -> DataFrame:
    """Convert a table as read over JDBC to the declared schema.

    Declared ``int`` time-of-day columns that arrive as timestamps (SQL
    ``TIME``) become seconds since midnight; everything else is cast to its
    declared type.  NULLs stay NULL; omitted columns get their defaults.
    """
    spec = ALL_TABLES[table]
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    converted = df
    for col in spec.columns:
        incoming = types.get(col.name)
        if incoming is None:
            continue
        if isinstance(col.dtype, T.IntegerType) and isinstance(incoming, (T.TimestampType, T.TimestampNTZType)):
            converted = converted.withColumn(col.name, seconds_of_day(col.name))
    return apply_defaults(converted, spec)


def _id_bounds(spark: SparkSession, url: str, table: str, properties: dict) -> tuple[int, int] | None:
    query = f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {table}) AS bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row[0] is None:
        return None
    return int(row[0]), int(row[1])


def read_jdbc_table(
    spark: SparkSession, url: str, table: str, properties: dict, partitions: int = 8
) -> DataFrame:
    """Read one table over JDBC in ``partitions`` id ranges and conform it."""
    bounds = _id_bounds(spark, url, table, properties)
    if bounds is None:
        df = spark.read.jdbc(url, table, properties=properties)
    else:
        lo, hi = bounds
        df = spark.read.jdbc(
            url,
            table,
            column="id",
            lowerBound=lo,
            upperBound=hi + 1,
            numPartitions=max(1, min(partitions, hi - lo + 1)),
            properties=properties,
        )
    return conform_jdbc(df, table)


def load_from_jdbc(
    spark: SparkSession,
    url: str,
    properties: dict,
    names=None,
    present: set[str] | None = None,
    partitions: int = 8,
) -> dict[str, DataFrame]:
    """Load the named tables (default: all declared tables) from the database.

    ``present`` names the tables that exist in the database; the others
    load as empty tables of their declared schema.
    """
    names = list(TABLES) if names is None else list(names)
    out = {}
    for name in names:
        if present is not None and name not in present:
            out[name] = empty_table(spark, name)
        else:
            out[name] = read_jdbc_table(spark, url, name, properties, partitions)
    return out

