"""Ordered ids and balanced time buckets.

New rows get ids ``base + 1, base + 2, ...`` in a global order.  A global
``row_number`` would run in a single task, so the order key is cut into
buckets at approximate quantiles: rows are numbered within their bucket
(one window partition per bucket, all of similar size), and each bucket
adds the number of rows in the buckets before it, taken from a table with
one row per bucket.  The quantiles are computed once on the driver from a
sketch and enter the plan as literals, so a recomputed task assigns the
same ids.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def time_key(ts: str | Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, independent of time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def default_buckets(df: DataFrame) -> int:
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def quantile_cuts(df: DataFrame, key: Column, buckets: int | None = None) -> list[float]:
    """Approximate quantiles of ``key`` cutting ``df`` into ``buckets`` parts of similar size.

    One pass over ``df`` builds a quantile sketch; only the cut values
    (as many as buckets) come back to the driver.
    """
    n = buckets or default_buckets(df)
    if n <= 1:
        return []
    probs = [i / n for i in range(1, n)]
    keyed = df.select(key.cast("double").alias("_order_key"))
    return sorted(set(keyed.approxQuantile("_order_key", probs, 1.0 / (4 * n))))


def with_buckets(
    df: DataFrame, key: Column, buckets: int | None = None, cuts: list[float] | None = None
) -> DataFrame:
    """Add ``_bucket``: the index of ``key`` among approximate quantiles (or given ``cuts``).

    Buckets follow the order of ``key`` and hold similar numbers of rows;
    equal keys always share a bucket.  Rows with a NULL key get bucket 0.
    """
    if cuts is None:
        cuts = quantile_cuts(df, key, buckets)
    keyed = df.withColumn("_order_key", key.cast("double"))
    if not cuts:
        return df.withColumn(BUCKET, F.lit(0))
    splits = [float("-inf"), *cuts, float("inf")]
    bucketizer = Bucketizer(splits=splits, inputCol="_order_key", outputCol="_b", handleInvalid="keep")
    out = bucketizer.transform(keyed)
    return out.withColumn(BUCKET, F.coalesce(F.col("_b").cast("int"), F.lit(0))).drop("_order_key", "_b")


def assign_ids(
    df: DataFrame,
    order_by: list[str],
    base: int,
    id_col: str = "id",
    buckets: int | None = None,
    key: Column | None = None,
    cuts: list[float] | None = None,
) -> DataFrame:
    """Number the rows of ``df`` ``base + 1, base + 2, ...`` in ``order_by`` order.

    ``order_by`` must be a total order (unique per row).  ``key`` is a
    numeric expression monotone in the first order column; it defaults to
    that column, converted to microseconds when it is a timestamp.
    """
    first = order_by[0]
    if key is None:
        dtype = dict(df.dtypes)[first]
        key = time_key(first) if dtype.startswith("timestamp") else F.col(first)
    bucketed = with_buckets(df, key, buckets, cuts)
    counts = bucketed.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: the bucket count bounds its size, so it is broadcast.
    offsets = counts.select(BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(BUCKET).orderBy(*order_by)
    numbered = bucketed.withColumn("_rn", F.row_number().over(within))
    return (
        numbered.join(F.broadcast(offsets), BUCKET)
        .withColumn(id_col, (F.lit(base) + F.col("_offset") + F.col("_rn")).cast("long"))
        .drop(BUCKET, "_offset", "_rn")
    )


def max_id(df: DataFrame, col: str = "id") -> int:
    """Greatest stored id, 0 for an empty table (ids start at 1)."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0
