"""The tracking jobs: applying the command log to the stored tables.

State lives in one folder.  A run reads the newest committed state (or the
source tables the first time), applies the commands it has not applied
before, writes what it produced and only then appends a row to
``runs.parquet``, which is the commit.  Readers only look at committed
versions, so a run that dies before its commit is never seen, and its
retry overwrites what it left.

The continuous ingest keeps work entries append-only.  A closed entry never
changes again (commands only close open entries), so each run appends the
entries it closed or created to ``closed/version=k``, and readers skip those
that were still running then; the running entries (one per worker, plus
forgotten ones) are rewritten by every run, in ``v{k}/open``.  Created tasks, the handled ``seq`` values and the rejected
commands are appended the same way.  What a run writes therefore grows
with the commands it applies, not with the size of the history.  It still
reads the task table and the handled ``seq`` values whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import tasks as T
from workledger.operators import tracking
from workledger.operators.ids import max_id
from workledger.schema import ALL_TABLES
from workledger.session import materialize
from workledger.sources.tables import apply_defaults, load_tables

RUNS = "runs.parquet"
BY_WORKER = ("worker_id",)


def _committed(spark: SparkSession, state: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{state}/{RUNS}")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return None
        raise


def _commit(spark: SparkSession, state: str, version: int, label: str) -> None:
    row = spark.createDataFrame([(version, label, dt.datetime.now())], "version int, label string, finished_at timestamp")
    row.coalesce(1).write.mode("append").parquet(f"{state}/{RUNS}")


def _latest(spark: SparkSession, state: str) -> int:
    runs = _committed(spark, state)
    if runs is None:
        return 0
    return runs.agg(F.max("version")).first()[0] or 0


def _done(spark: SparkSession, state: str, label: str) -> bool:
    runs = _committed(spark, state)
    return runs is not None and runs.where(F.col("label") == label).limit(1).count() > 0


def _version_dir(state: str, version: int) -> str:
    return f"{state}/v{version:05d}"


def _append(df: DataFrame, state: str, part: str, version: int, by_date: bool = False) -> None:
    if by_date:
        # Contiguous dates per task: few, large files per date folder.
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        laid_out = df.repartitionByRange(partitions, F.col("date"), F.col("id")).sortWithinPartitions("date")
        laid_out.write.mode("overwrite").partitionBy("date").parquet(f"{state}/{part}/version={version}")
    else:
        df.write.mode("overwrite").parquet(f"{state}/{part}/version={version}")


def _running(spark: SparkSession, state: str, version: int) -> DataFrame:
    path = f"{_version_dir(state, version)}/open_entries.parquet"
    return apply_defaults(spark.read.schema(ALL_TABLES["day_entries"].struct).parquet(path), "day_entries")


def _appended(spark: SparkSession, state: str, part: str, table: str | None, schema: str | None, upto: int) -> DataFrame:
    """Rows appended to ``part`` by the committed versions up to ``upto``."""
    if table is not None:
        spec = ALL_TABLES[table]
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.struct.fields)
    rows = spark.read.schema(f"{schema}, version int").parquet(f"{state}/{part}")
    rows = rows.where(F.col("version") <= upto).drop("version")
    return apply_defaults(rows, table) if table is not None else rows


META = "max_entry_id long"


def _apply_run(
    spark: SparkSession,
    source: str,
    state: str,
    commands: DataFrame,
    label: str,
    one_row_per_id: bool,
    skip_handled: bool,
) -> int:
    """Apply ``commands`` per worker on top of the newest committed version; commit the next one.

    ``one_row_per_id`` keeps one stored row per id when the history is
    taken over; ``skip_handled`` skips commands a committed run already
    handled, which makes a rerun over the same log change nothing.
    """
    version = _latest(spark, state)
    nxt = version + 1
    if version == 0:
        stored = load_tables(spark, source, ["tasks", "day_entries"])
        entries = materialize(stored["day_entries"].dropDuplicates(["id"]), "history") if one_row_per_id else stored["day_entries"]
        # The first run takes over the stored history once, as version 0.
        _append(stored["tasks"], state, "tasks", 0)
        _append(entries.where(F.col("stop").isNotNull()), state, "closed", 0, by_date=True)
        tasks = _appended(spark, state, "tasks", "tasks", None, 0)
        running = entries.where(F.col("stop").isNull())
        base_entry = max_id(entries)
        handled = spark.createDataFrame([], "seq long")
    else:
        tasks = _appended(spark, state, "tasks", "tasks", None, version)
        running = _running(spark, state, version)
        base_entry = spark.read.schema(META).parquet(f"{_version_dir(state, version)}/meta.parquet").first()[0]
        handled = (
            _appended(spark, state, "applied", None, "seq long", version)
            if skip_handled
            else spark.createDataFrame([], "seq long")
        )
    fresh = materialize(T.distinct_commands(commands).join(handled, "seq", "left_anti"), "fresh-commands")
    out = tracking.replay_commands(
        {"tasks": tasks, "day_entries": running, "commands": fresh}, by=BY_WORKER, base_entry_id=base_entry, copies=False
    )
    # New entries come in order of time, so each task has few dates; the few stored ones are gathered by date.
    entries = out["stored_entries"].repartition("date").unionByName(out["new_entries"])
    appended = f"{state}/closed/version={nxt}"
    entries.write.mode("overwrite").partitionBy("date").parquet(appended)
    result = spark.read.schema(entries.schema).parquet(appended)
    _append(out["created"], state, "tasks", nxt)
    _append(fresh.select("seq"), state, "applied", nxt)
    _append(out["rejected"], state, "rejected", nxt)
    folder = _version_dir(state, nxt)
    result.where(F.col("stop").isNull()).write.mode("overwrite").parquet(f"{folder}/open_entries.parquet")
    top = max(base_entry, max_id(result))
    spark.createDataFrame([(top,)], META).write.mode("overwrite").parquet(f"{folder}/meta.parquet")
    _commit(spark, state, nxt, label)
    return nxt


def ingest_command_log(spark: SparkSession, source: str, log: DataFrame, state: str) -> DataFrame:
    """Apply ``log`` per worker to the newest tables in ``state`` and commit a new version.

    Repeated deliveries are dropped, commands already handled by an earlier
    run are skipped (so a rerun over the same log changes nothing),
    rejected commands are kept with their reason, created tasks are
    appended, and ``day_entries`` is upserted by id: one row per id, with
    stops set and new entries added.  Returns ``day_entries`` as written.
    """
    version = _apply_run(spark, source, state, log, "ingest", one_row_per_id=True, skip_handled=True)
    return entries_at(spark, state, version)


def entries_at(spark: SparkSession, state: str, version: int) -> DataFrame:
    """``day_entries`` as of a committed ingest version: closed history plus running entries."""
    closed = _appended(spark, state, "closed", "day_entries", None, version).where(F.col("stop").isNotNull())
    return closed.unionByName(_running(spark, state, version))


def rejected_at(spark: SparkSession, state: str, version: int) -> DataFrame:
    """Commands refused by the committed runs up to ``version``: ``seq`` and ``reason``."""
    return _appended(spark, state, "rejected", None, "seq long, reason string", version)


def replay_month_by_month(spark: SparkSession, source: str, log: DataFrame, state: str) -> DataFrame:
    """Apply ``log`` one calendar month of ``ts`` at a time, each run continuing from the last.

    Every run appends what it closed and created and commits under the
    month's label; a restart skips the months already committed and
    continues from the newest version.  Commands without a time belong to
    no month; the first month's run takes them and records them as rejected.  Returns ``day_entries`` after the last
    run, repeated stored rows kept.
    """
    month_of = F.trunc(F.to_date("ts"), "month").alias("month")
    months = sorted(r.month for r in log.where(F.col("ts").isNotNull()).select(month_of).distinct().collect())
    version = _latest(spark, state)
    for month in months:
        label = month.isoformat()
        if _done(spark, state, label):
            continue
        first = F.lit(month).cast("timestamp_ntz")
        after = F.add_months(F.lit(month), 1).cast("timestamp_ntz")
        in_month = (F.col("ts") >= first) & (F.col("ts") < after)
        if month == months[0]:
            in_month |= F.col("ts").isNull()
        version = _apply_run(spark, source, state, log.where(in_month), label, one_row_per_id=False, skip_handled=False)
    if version == 0:
        return load_tables(spark, source, ["day_entries"])["day_entries"]
    return entries_at(spark, state, version)
