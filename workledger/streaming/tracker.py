"""Tracking work continuously from a stream of start and stop commands.

The command log arrives as a stream (for example Parquet files dropped in
a folder) in ``seq`` order.  A command is *late* when its ``ts`` is more
than ``delay`` before the greatest ``ts`` of any row with a smaller
``seq`` or from an earlier batch; late commands are dropped to a side output.  All others are
applied per timeline exactly as the batch replay applies them.

Each micro-batch is handled in ``foreachBatch`` with batch DataFrame jobs,
and the tracker's state lives in tables written per batch id below
``state``:

* ``v{batch}/meta``: highest ``seq`` and ``ts`` seen, highest task id;
* ``v{batch}/pending``: accepted commands that a later, not-late command
  could still precede; they wait until the greatest ``ts`` seen minus
  ``delay`` has passed them, and are then released in ``(ts, seq)``
  order, so disorder within the delay never changes the result;
* ``v{batch}/open``: the running entry of each timeline;
* ``v{batch}/created``: tasks created for unknown names so far;
* ``v{batch}/totals``: seconds and entries per worker and day;
* ``events/batch={batch}``: entries as they open and as they close;
* ``dropped/batch={batch}``: commands not applied, with the reason.
* ``forgotten/batch={batch}``: entries found to run longer than ``limit``, if one is set;

* ``handled/batch={batch}``: the ``seq`` of every command seen, so that a
  repeated delivery is recognised, and a command that comes after ones with
  a greater ``seq`` is not taken for one.

A batch writes all of its folders (overwriting a previous attempt of the
same batch) and then appends its version to ``commits``.  A rerun batch
reads the state of the newest committed batch before it, so retries and
restarts neither lose nor repeat anything.

Stream batch ``n`` has version ``2n``.  Releasing what still waits, when the
input seems to have ended, gives the odd version after the newest batch.  No
batch builds on an odd version, and it counts only while it is the newest:
if more commands do come, they continue from the last stream batch.
"""

from __future__ import annotations

import datetime as dt
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workledger.functions.columns import duration, seconds_of_day
from workledger.operators import tasks as T
from workledger.operators.ids import BUCKET, max_id, with_buckets
from workledger.operators.tracking import with_next_command
from workledger.schema import COMMANDS, TASK_COLUMNS
from workledger.session import materialize

COMMAND_COLUMNS = COMMANDS.column_names
COMMAND_SCHEMA = "seq long, ts timestamp_ntz, action string, task_name string, worker_id long"
TASK_SCHEMA = "id long, project_id long, name string, link string, task_type_id long"
EVENT_SCHEMA = "worker_id long, seq long, task_name string, date date, start int, stop int"
OPEN_SCHEMA = "worker_id long, seq long, task_name string, ts timestamp_ntz"
TOTALS_SCHEMA = "worker_id long, date date, total long, entries long"
DROPPED_SCHEMA = "seq long, reason string"
FORGOTTEN_SCHEMA = "worker_id long, seq long, task_name string, started timestamp_ntz"
META_SCHEMA = "max_seq long, max_ts timestamp_ntz, max_task_id long"
LATE = "late"
OF_STREAM = "batch_id % 2 = 0"
TIMELINE = ("worker_id",)


def with_max_before(df: DataFrame, order: str, value: str, out: str, buckets: int | None = None) -> DataFrame:
    """The distinct rows of ``df`` with ``out``: the greatest ``value`` over rows with a smaller ``order``.

    Rows are cut into buckets of similar size along ``order`` and sorted once
    within their bucket: copies of a row then follow each other and only the
    first is kept, and a running window gives the maximum so far.  A table with
    one row per bucket gives the maximum of all earlier buckets.
    """
    bucketed = with_buckets(df, F.col(order), buckets)
    same_row = Window.partitionBy(BUCKET, order, *[c for c in df.columns if c != order]).orderBy(order)
    copies = same_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Both windows below work on this one shuffle.
    rows = bucketed.repartition(BUCKET).withColumn("_copy", F.count(F.lit(1)).over(copies)).where(F.col("_copy") == 1).drop("_copy")
    earlier_rows = Window.partitionBy(BUCKET).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    within = rows.withColumn("_max_in", F.max(value).over(earlier_rows))
    per_bucket = bucketed.groupBy(BUCKET).agg(F.max(value).alias("_bucket_max"))
    earlier_buckets = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket: its size is bounded by the bucket count.
    prior = per_bucket.select(BUCKET, F.max("_bucket_max").over(earlier_buckets).alias("_max_prior"))
    return (
        within.join(F.broadcast(prior), BUCKET)
        .withColumn(out, F.greatest("_max_in", "_max_prior"))
        .drop(BUCKET, "_max_in", "_max_prior")
    )


class StreamTracker:
    """``foreachBatch`` handler that turns a command stream into work entries.

    By default each ``worker_id`` is one timeline; with ``by=()`` all workers share
    one, and a command closes the open entry whoever opened it.  Name resolution
    and task creation are shared by all timelines.

    With ``limit`` the tracker also reports work that someone forgot to stop: an
    entry is reported once, by the first batch after which no command can
    arrive any more that would have ended it within ``limit``.
    """

    def __init__(
        self,
        spark: SparkSession,
        tasks: DataFrame,
        state: str,
        delay: dt.timedelta = dt.timedelta(hours=1),
        by: tuple[str, ...] = TIMELINE,
        limit: dt.timedelta | None = None,
    ):
        self.spark = spark
        self.tasks = tasks.select(*TASK_COLUMNS)
        self.state = state.rstrip("/")
        self.delay = delay
        self.by = by
        self.limit = limit
        self._stored_max_task = None

    # State -----------------------------------------------------------------

    def _path(self, *parts: str) -> str:
        return "/".join([self.state, *parts])

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema("batch_id long").parquet(self._path("commits.parquet"))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err):
                return None
            raise

    def last_committed(self, before: int | None = None) -> int | None:
        """The newest committed version, or the newest stream batch below ``before``, as one aggregate."""
        commits = self._commits()
        if commits is None:
            return None
        if before is not None:
            commits = commits.where(F.col("batch_id") < before).where(OF_STREAM)
        return commits.agg(F.max("batch_id")).first()[0]

    def _read(self, version: int, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(f"v{version:08d}", f"{name}.parquet"))

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    def _load(self, before: int) -> dict:
        v = self.last_committed(before)
        if v is None:
            if self._stored_max_task is None:
                self._stored_max_task = max_id(self.tasks)
            return {
                "max_seq": None,
                "max_ts": None,
                "max_task_id": self._stored_max_task,
                "pending": self._empty(COMMAND_SCHEMA),
                "open": self._empty(OPEN_SCHEMA),
                "created": self._empty(TASK_SCHEMA),
                "totals": self._empty(TOTALS_SCHEMA),
            }
        meta = self._read(v, "meta", META_SCHEMA).first()
        return {
            "max_seq": meta.max_seq,
            "max_ts": meta.max_ts,
            "max_task_id": meta.max_task_id,
            "pending": self._read(v, "pending", COMMAND_SCHEMA),
            "open": self._read(v, "open", OPEN_SCHEMA),
            "created": self._read(v, "created", TASK_SCHEMA),
            "totals": self._read(v, "totals", TOTALS_SCHEMA),
        }

    def _write(self, batch_id: int, name: str, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self._path(f"v{batch_id:08d}", f"{name}.parquet"))

    # One micro-batch ---------------------------------------------------------

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.process(batch, 2 * batch_id)

    def _unseen(self, rows: DataFrame, version: int, first: int | None, max_seq: int | None) -> DataFrame:
        """Commands that no earlier batch had.  Only a batch whose ``first`` seq reaches back looks at what was handled."""
        if max_seq is None or first is None or first > max_seq:
            return rows
        handled = self.spark.read.schema("seq long, batch long").parquet(self._path("handled"))
        earlier = self._valid_batches(handled.where((F.col("batch") < version) & (F.col("seq") >= first)))
        return rows.join(earlier.select("seq"), "seq", "left_anti")

    def _overdue(self, max_ts: dt.datetime | None):
        """Whether an entry's ``limit`` had passed, and the delay after it, when ``max_ts`` was the greatest time seen."""
        if max_ts is None:
            return F.lit(False)
        return F.col("ts") < F.lit(max_ts - self.limit - self.delay).cast("timestamp_ntz")

    def _forgotten(self, running: DataFrame, opened: DataFrame, earlier: dt.datetime | None, now: dt.datetime | None) -> DataFrame:
        """Entries newly known to have run longer than ``limit``.

        ``running`` were open before this batch, so those overdue at the ``earlier`` greatest time are reported already.
        """
        limit_us = int(self.limit.total_seconds() * 1_000_000)
        too_long = F.col("_next_ts").isNull() | (F.col("_next_ts") > F.col("ts") + F.expr(f"INTERVAL {limit_us} MICROSECONDS"))
        columns = ["worker_id", "seq", "task_name", "ts", "_next_ts"]
        entries = running.where(~self._overdue(earlier)).select(*columns).unionByName(opened.select(*columns))
        found = entries.where(self._overdue(now) & too_long)
        return found.select("worker_id", "seq", F.nullif("task_name", F.lit("")).alias("task_name"), F.col("ts").alias("started"))

    def process(self, batch: DataFrame, batch_id: int, final: bool = False) -> None:
        """Apply one micro-batch as version ``batch_id``; with ``final`` every pending command is released."""
        st = self._load(batch_id)
        # Rows of one timeline agree on these columns.
        line = [F.col(c).alias(f"_line_{c}") for c in self.by] or [F.lit(0).alias("_line")]
        lines = [f"_line_{c}" for c in self.by] or ["_line"]
        delay_us = int(self.delay.total_seconds() * 1_000_000)

        # Written as it comes: finding what is new and what is late takes several looks at the batch.
        rows = materialize(batch.select(*COMMAND_COLUMNS), "batch")
        seen = rows.agg(F.min("seq").alias("first"), F.max("seq").alias("s"), F.max("ts").alias("t")).first()
        max_seq = max((x for x in (st["max_seq"], seen.s) if x is not None), default=None)
        max_ts = max((x for x in (st["max_ts"], seen.t) if x is not None), default=None)
        rows = self._unseen(rows, batch_id, seen.first, st["max_seq"])
        rows = with_max_before(rows, "seq", "ts", "_before")
        before = F.greatest(F.col("_before"), F.lit(st["max_ts"]).cast("timestamp_ntz"))
        late = F.col("ts").isNotNull() & before.isNotNull() & (F.col("ts") < before - F.expr(f"INTERVAL {delay_us} MICROSECONDS"))
        reason = (
            F.when(late, F.lit(LATE))
            .when(~T.is_valid_action() | F.col("action").isNull(), F.lit("action"))
            .when(F.col("ts").isNull(), F.lit("no_time"))
        )
        # Written once: name resolution and several outputs read the distinct commands again.
        classified = materialize(rows.withColumn("_reason", reason).drop("_before"), "classified")

        fresh = classified.where(F.col("_reason").isNull()).select(*COMMAND_COLUMNS)
        candidates = st["pending"].select(*COMMAND_COLUMNS).unionByName(fresh)
        if final or max_ts is None:
            released, pending = candidates, candidates.where(F.lit(False))
        else:
            horizon = F.lit(max_ts - self.delay).cast("timestamp_ntz")
            released = candidates.where(F.col("ts") < horizon)
            pending = candidates.where(F.col("ts") >= horizon)

        known_tasks = self.tasks.unionByName(st["created"].select(*TASK_COLUMNS))
        starts = released.where(F.col("action") == T.START)
        per_name, created_now = T.name_resolution({"tasks": known_tasks}, starts, base_id=st["max_task_id"])
        # Written once: every output below reads the released commands, and the entries among them, again.
        resolved = materialize(T.with_outcome(released, per_name), "released")
        refused = resolved.where(F.col("outcome") == T.REJECTED).select("seq", "reason")
        applied = resolved.where(F.col("outcome") != T.REJECTED).select(*COMMAND_COLUMNS)

        firsts = applied.select(*line, "ts").groupBy(*lines).agg(F.min("ts").alias("_close_ts"))
        prev_open = st["open"].select("*", *line)
        closing = prev_open.join(firsts, lines, "inner").select(
            "worker_id", "seq", "task_name", F.to_date("ts").alias("date"), seconds_of_day("ts").alias("start"),
            seconds_of_day("_close_ts").alias("stop"),
        )
        still_open = prev_open.join(firsts, lines, "left_anti").drop(*lines)
        timeline = with_next_command(applied, self.by)
        opened = materialize(timeline.where(F.col("action") == T.START), "opened")
        opening = opened.select(
            "worker_id", "seq", "task_name", F.to_date("ts").alias("date"), seconds_of_day("ts").alias("start"),
            seconds_of_day("_next_ts").alias("stop"),
        )
        open_now = still_open.unionByName(
            opened.where(F.col("_next_ts").isNull()).select("worker_id", "seq", "task_name", "ts")
        )
        events = closing.unionByName(opening)
        closed = events.where(F.col("stop").isNotNull())
        delta = closed.groupBy("worker_id", "date").agg(
            F.sum(duration()).alias("total"), F.count(F.lit(1)).alias("entries")
        )
        totals = (
            st["totals"]
            .unionByName(delta)
            .groupBy("worker_id", "date")
            .agg(F.sum("total").alias("total"), F.sum("entries").alias("entries"))
        )
        dropped = classified.where(F.col("_reason").isNotNull()).select(
            "seq", F.col("_reason").alias("reason")
        ).unionByName(refused)

        if self.limit is not None:
            running = prev_open.join(firsts, lines, "left").withColumnRenamed("_close_ts", "_next_ts")
            forgotten = self._forgotten(running, opened, st["max_ts"], max_ts)
            forgotten.write.mode("overwrite").parquet(self._path("forgotten", f"batch={batch_id}"))

        new_max_task = max_id(created_now)
        max_task_id = max(st["max_task_id"], new_max_task)

        events.write.mode("overwrite").parquet(self._path("events", f"batch={batch_id}"))
        dropped.write.mode("overwrite").parquet(self._path("dropped", f"batch={batch_id}"))
        classified.select("seq").write.mode("overwrite").parquet(self._path("handled", f"batch={batch_id}"))
        self._write(batch_id, "pending", pending)
        self._write(batch_id, "open", open_now)
        self._write(batch_id, "created", st["created"].unionByName(created_now))
        self._write(batch_id, "totals", totals)
        meta = self.spark.createDataFrame([(max_seq, max_ts, max_task_id)], META_SCHEMA)
        self._write(batch_id, "meta", meta)
        commit = self.spark.createDataFrame([(batch_id,)], "batch_id long")
        commit.write.mode("append").parquet(self._path("commits.parquet"))

    def finish(self) -> None:
        """Release every pending command, as the input has ended; a stream that goes on after all takes them back."""
        newest = self.last_committed()
        last = -2 if newest is None else newest - newest % 2
        self.process(self.spark.createDataFrame([], COMMANDS.struct), last + 1, final=True)

    # Results ---------------------------------------------------------------

    def _latest(self) -> int:
        last = self.last_committed()
        if last is None:
            raise RuntimeError("no batch has been committed yet")
        return last

    def _valid_batches(self, df: DataFrame) -> DataFrame:
        """Output of committed stream batches, and of a final release if nothing came after it."""
        counts = f"{OF_STREAM} or batch_id = {self._latest()}"
        commits = self._commits().where(counts).select(F.col("batch_id").alias("batch")).distinct()
        return df.join(commits, "batch", "left_semi")

    def entries(self) -> DataFrame:
        """One row per opened entry, in its latest state (``stop`` NULL while running)."""
        schema = f"{EVENT_SCHEMA}, batch long"
        events = self._valid_batches(self.spark.read.schema(schema).parquet(self._path("events")))
        latest = F.max_by(F.struct("worker_id", "task_name", "date", "start", "stop"), F.col("batch"))
        return events.groupBy("seq").agg(latest.alias("_e")).select(
            F.col("_e.worker_id").alias("worker_id"),
            "seq",
            F.col("_e.task_name").alias("task_name"),
            F.col("_e.date").alias("date"),
            F.col("_e.start").alias("start"),
            F.col("_e.stop").alias("stop"),
        )

    def running(self) -> DataFrame:
        """The running entry of each timeline: ``worker_id, seq, task_name, since``."""
        return self._read(self._latest(), "open", OPEN_SCHEMA).withColumnRenamed("ts", "since")

    def day_totals(self) -> DataFrame:
        """Seconds tracked and closed entries per worker and day of the entry's start."""
        return self._read(self._latest(), "totals", TOTALS_SCHEMA)

    def dropped(self) -> DataFrame:
        """Every command the tracker did not apply, with the reason."""
        schema = f"{DROPPED_SCHEMA}, batch long"
        rows = self._valid_batches(self.spark.read.schema(schema).parquet(self._path("dropped")))
        return rows.groupBy("seq").agg(F.min_by("reason", "batch").alias("reason"))

    def forgotten(self) -> DataFrame:
        """Every entry reported as forgotten, also if it was stopped later."""
        schema = f"{FORGOTTEN_SCHEMA}, batch long"
        return self._valid_batches(self.spark.read.schema(schema).parquet(self._path("forgotten"))).drop("batch")

    def created_tasks(self) -> DataFrame:
        return self._read(self._latest(), "created", TASK_SCHEMA)


def command_stream(spark: SparkSession, landing: str, files_per_batch: int | None = 1) -> DataFrame:
    """The command log as a stream of Parquet files in ``landing``, read with the declared schema.

    With ``files_per_batch`` None a batch takes all files that are new, which
    suits a log that arrives in parts of many files each.
    """
    reader = spark.readStream.schema(COMMANDS.struct)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def track(
    stream: DataFrame,
    tracker: StreamTracker,
    checkpoint: str,
    available_now: bool = True,
    finish: bool = False,
):
    """Run ``tracker`` over ``stream``; with ``available_now`` process what is there and stop.

    ``finish`` releases the commands still waiting for the delay once the
    available input is processed, for a log that has ended.
    """
    writer = stream.writeStream.foreachBatch(tracker).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if finish:
            tracker.finish()
        return query
    return writer.start()


__all__ = ["StreamTracker", "command_stream", "track", "with_max_before"]
