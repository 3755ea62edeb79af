"""Turning a log of start and stop commands into work intervals.

The tracking tool applies commands one at a time: every accepted command
closes whatever is open on its timeline (setting ``stop`` to its time of
day), and a start then opens a new entry.  Here the whole log is applied
at once as set operations:

* name resolution is a per-name aggregate (see :mod:`tasks`), so rejected
  starts are known before any timeline is built;
* the entry a start opens is closed by the next accepted command of the
  same timeline, found with ``lead`` over ``(ts, seq)``;
* stored entries that are still open close at the timeline's first
  accepted command;
* new entries get ids above the stored maximum in global ``(ts, seq)``
  order.

A timeline is one worker (``by=("worker_id",)``) or the whole log
(``by=()``).  Neither is ever gathered into a single task: the ``lead``
runs within (timeline, time bucket) groups of similar size, and the last
row of each group takes its successor from the next group's first row,
found in a table with one row per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions.columns import seconds_of_day
from workledger.operators import tasks as T
from workledger.operators.ids import BUCKET, assign_ids, max_id, quantile_cuts, time_key, with_buckets
from workledger.schema import DAY_ENTRY_COLUMNS
from workledger.session import checkpoint_root, materialize

Db = dict[str, DataFrame]


def _entry_columns(df: DataFrame) -> DataFrame:
    return df.select(*DAY_ENTRY_COLUMNS)


def with_next_command(
    df: DataFrame, by: tuple[str, ...], buckets: int | None = None, cuts: list[float] | None = None
) -> DataFrame:
    """Add ``_next_ts``: the time of the next row of the same timeline in ``(ts, seq)`` order.

    ``df`` must hold one row per ``seq`` with a non-NULL ``ts``.  ``cuts``
    (microsecond time keys) may be given to reuse buckets already computed.
    Each (timeline, bucket) group gets one more row, dropped again at the end,
    with the first time of the timeline's next non-empty bucket, so one sort of
    the rows is enough.
    """
    bucketed = with_buckets(df, time_key("ts"), buckets, cuts)
    firsts = bucketed.groupBy(*by, BUCKET).agg(F.min("ts").alias("_first_ts"))
    later = Window.partitionBy(*by).orderBy(BUCKET)
    ends = firsts.select(*by, BUCKET, F.lead("_first_ts").over(later).alias("ts"), F.lit(True).alias("_end"))
    rows = bucketed.unionByName(ends.where(F.col("ts").isNotNull()), allowMissingColumns=True)
    in_group = Window.partitionBy(*by, BUCKET).orderBy("ts", F.col("seq").asc_nulls_last())
    return rows.withColumn("_next_ts", F.lead("ts").over(in_group)).where(F.col("_end").isNull()).drop(BUCKET, "_end")


def first_command_per_timeline(commands: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Time of the first command of each timeline; one row per timeline."""
    return commands.groupBy(*by).agg(F.min("ts").alias("_close_ts"))


def close_open_entries(day_entries: DataFrame, closers: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Set ``stop`` of every open stored entry to the time of day of its timeline's closer.

    ``closers`` holds at most one row per timeline with ``_close_ts``.
    Closed entries pass through without a shuffle; only open ones are
    joined.  Repeated stored rows stay repeated.
    """
    closed = day_entries.where(F.col("stop").isNotNull())
    open_rows = day_entries.where(F.col("stop").isNull())
    if by:
        updated = open_rows.join(closers, list(by), "left")
    else:
        close_ts = closers.select("_close_ts").first()
        updated = open_rows.withColumn("_close_ts", F.lit(close_ts[0] if close_ts else None).cast("timestamp_ntz"))
    updated = updated.withColumn("stop", seconds_of_day("_close_ts")).drop("_close_ts")
    return closed.unionByName(_entry_columns(updated))


def stop_entries(db: Db, by: tuple[str, ...] = ()) -> DataFrame:
    """Close every running entry at its timeline's first stop command, whatever its date."""
    stops = db["commands"].where((F.col("action") == T.STOP) & F.col("ts").isNotNull())
    return close_open_entries(db["day_entries"], first_command_per_timeline(stops, by), by)


def _resolved_commands(db: Db, copies: bool = True) -> tuple[DataFrame, DataFrame]:
    """Accepted commands with their resolution, and the created tasks.

    The per-name resolution (one row per distinct name) and the resolved
    log are written once below the checkpoint root: every later step (time
    buckets, ``lead``, ids, closing stored entries) reads them several
    times, and a lost executor never recomputes name resolution.
    """
    checkpoint_root(db["commands"].sparkSession)
    per_name, created = T.name_resolution(db, T.timed_starts(db["commands"]))
    resolved = materialize(T.with_outcome(T.accepted_commands(db["commands"], copies), per_name), "resolved-log")
    return resolved, created


def apply_timeline(applied: DataFrame, by: tuple[str, ...], base_id: int, buckets: int | None = None) -> DataFrame:
    """New entries from applied commands: numbered starts with the time of the next command.

    The log is cut into buckets at quantiles of ``ts`` and range-partitioned
    once by bucket.  On that partitioning one window numbers the starts
    within each bucket and another finds, within each (timeline, bucket)
    group, the next command; neither needs another shuffle.  Before the
    shuffle, each group gets one *sentinel* row holding the first time of
    its timeline's next non-empty bucket, so ``lead`` carries the last
    command of a group across the bucket boundary by itself.  Both helper
    tables (one row per bucket, one row per timeline and bucket) come from
    partial aggregates of the rows before the shuffle.
    """
    cuts = quantile_cuts(applied, time_key("ts"), buckets)
    parts = len(cuts) + 1
    is_start = (F.col("action") == T.START).cast("long")
    tagged = with_buckets(applied, time_key("ts"), cuts=cuts).select(
        "seq", "ts", "action", "task_id", *dict.fromkeys(["worker_id", *by]), BUCKET
    )
    later = Window.partitionBy(*by).orderBy(BUCKET)
    sentinels = (
        tagged.groupBy(*by, BUCKET)
        .agg(F.min("ts").alias("_first_ts"), F.first("worker_id").alias("_w"))
        .select(*by, BUCKET, F.lead("_first_ts").over(later).alias("ts"), "_w")
        .where(F.col("ts").isNotNull())
        .select(
            F.lit(None).cast("long").alias("seq"),
            "ts",
            F.lit(None).cast("string").alias("action"),
            F.lit(None).cast("long").alias("task_id"),
            *[F.col(c) for c in by if c != "worker_id"],
            F.col("_w" if "worker_id" not in by else "worker_id").alias("worker_id"),
            BUCKET,
        )
    )
    bucketed = tagged.unionByName(sentinels).repartitionByRange(parts, BUCKET)
    in_bucket = Window.partitionBy(BUCKET).orderBy("ts", F.col("seq").asc_nulls_last())
    in_group = Window.partitionBy(BUCKET, *by).orderBy("ts", F.col("seq").asc_nulls_last())
    ranked = bucketed.withColumns(
        {
            "_start_rank": F.sum(is_start).over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_next_ts": F.lead("ts").over(in_group),
        }
    )
    starts_before = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        tagged.groupBy(BUCKET)
        .agg(F.sum(is_start).alias("_starts"))
        .select(BUCKET, F.coalesce(F.sum("_starts").over(starts_before), F.lit(0)).alias("_offset"))
    )
    # One row per bucket: bounded by the bucket count, so it is broadcast.
    numbered = ranked.where(F.col("action") == T.START).join(F.broadcast(offsets), BUCKET)
    return numbered.select(
        (F.lit(base_id) + F.col("_offset") + F.col("_start_rank")).cast("long").alias("id"),
        "task_id",
        F.to_date("ts").alias("date"),
        seconds_of_day("ts").alias("start"),
        seconds_of_day("_next_ts").alias("stop"),
        F.lit(False).alias("invoiced"),
        "worker_id",
    )


def new_entries(applied: DataFrame, base_id: int, cuts: list[float] | None = None) -> DataFrame:
    """Entries opened by applied starts (with ``_next_ts``), numbered in ``(ts, seq)`` order."""
    starts = applied.where(F.col("action") == T.START)
    numbered = assign_ids(starts, ["ts", "seq"], base_id, cuts=cuts)
    return numbered.select(
        "id",
        "task_id",
        F.to_date("ts").alias("date"),
        seconds_of_day("ts").alias("start"),
        seconds_of_day("_next_ts").alias("stop"),
        F.lit(False).alias("invoiced"),
        "worker_id",
    )


def open_entries(db: Db) -> DataFrame:
    """New running entries for accepted starts whose names are not rejected."""
    resolved, _ = _resolved_commands(db)
    starts = resolved.where((F.col("action") == T.START) & (F.col("outcome") != T.REJECTED))
    return new_entries(starts.withColumn("_next_ts", F.lit(None).cast("timestamp_ntz")), max_id(db["day_entries"]))


def replay_commands(
    db: Db, by: tuple[str, ...] = (), buckets: int | None = None, base_entry_id: int | None = None, copies: bool = True
) -> dict[str, DataFrame]:
    """Apply the command log to stored tasks and entries.

    Returns ``tasks`` (stored plus created), ``created`` (the created tasks
    alone), ``day_entries`` (stored rows
    with their new stops, plus the new entries), both of these by themselves
    (``stored_entries`` and ``new_entries``) and ``rejected`` (commands
    not applied, with the reason).  New entry ids start above
    ``base_entry_id`` (default: the greatest id in ``day_entries``).  Without
    ``copies`` the log is known to hold every command once.
    """
    resolved, created = _resolved_commands(db, copies)
    applied = resolved.where(F.col("outcome") != T.REJECTED)
    keep = list(dict.fromkeys(["seq", "ts", "action", "task_id", "worker_id", *by]))
    base = max_id(db["day_entries"]) if base_entry_id is None else base_entry_id
    entries = apply_timeline(applied.select(*keep), by, base, buckets)
    stored = close_open_entries(db["day_entries"], first_command_per_timeline(applied, by), by)
    return {
        "tasks": db["tasks"].unionByName(created),
        "created": created,
        "day_entries": _entry_columns(stored).unionByName(entries),
        "stored_entries": _entry_columns(stored),
        "new_entries": entries,
        "rejected": rejected_commands(db, resolved, copies),
    }


def rejected_commands(db: Db, resolved: DataFrame | None = None, copies: bool = True) -> DataFrame:
    """Every distinct command the replay does not apply, with the first reason that holds.

    ``action``: not exactly start or stop; ``no_time``: NULL ts;
    ``ambiguous`` or ``too_long``: a start whose name cannot be resolved.
    """
    if resolved is None:
        resolved, _ = _resolved_commands(db, copies)
    unusable = ~T.is_valid_action() | F.col("action").isNull() | F.col("ts").isNull()
    found = db["commands"].where(unusable).select("seq", "ts", "action")
    invalid = (T.distinct_commands(found) if copies else found).select(
        "seq",
        F.when(~T.is_valid_action() | F.col("action").isNull(), F.lit("action")).otherwise(F.lit("no_time")).alias(
            "reason"
        ),
    )
    unresolved = resolved.where(F.col("outcome") == T.REJECTED).select("seq", "reason")
    return reduce(DataFrame.unionByName, [invalid, unresolved])
