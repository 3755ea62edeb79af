"""Jobs over whole work entries: double booking, billing and tasks stored twice.

Rows of ``day_entries`` that share an id are one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions.columns import SECONDS_PER_DAY, duration, name_key

Db = dict[str, DataFrame]


def double_booked_time(db: Db) -> DataFrame:
    """``booked``, ``worked`` and ``double_booked`` seconds per worker and calendar day.

    An entry that ran past midnight belongs to both days.  Entries are turned
    into steps, +1 where one starts and -1 where one stops, and those of one
    second are added up first.  So a day has at most 86401 steps, however
    many entries overlap in it.
    """
    entries = db["day_entries"].where("date is not null and start is not null and stop is not null and start <> stop")
    entries = entries.select("id", "worker_id", "date", "start", "stop").dropDuplicates(["id"])

    def steps(day: str, start: str, stop: str):
        return [F.struct(F.expr(day).alias("date"), F.expr(at).cast("int").alias("second"), F.lit(step).alias("step")) for at, step in ((start, 1), (stop, -1))]

    end = str(SECONDS_PER_DAY)
    late = F.array(*steps("date", "start", end), *steps("date_add(date, 1)", "0", "stop"))
    found = entries.select("worker_id", F.explode(F.when(F.col("start") < F.col("stop"), F.array(*steps("date", "start", "stop"))).otherwise(late)).alias("s"))
    found = found.groupBy("worker_id", "s.date", "s.second").agg(F.sum("s.step").alias("step"))
    in_order = Window.partitionBy("worker_id", "date").orderBy("second")
    found = found.select("worker_id", "date", F.sum("step").over(in_order).alias("at_once"), (F.lead("second").over(in_order) - F.col("second")).cast("long").alias("seconds"))
    days = found.where("at_once > 0").groupBy("worker_id", "date").agg(F.sum(F.col("at_once") * F.col("seconds")).alias("booked"), F.sum("seconds").alias("worked"))
    return days.select("worker_id", "date", "booked", "worked", (F.col("booked") - F.col("worked")).alias("double_booked"))


def _billable():
    return F.col("start").isNotNull() & F.col("stop").isNotNull() & ~F.coalesce("invoiced", F.lit(False))


def _clients_of_tasks(db: Db) -> DataFrame:
    """Each task id with each of its projects, once, and the project's client."""
    clients = db["trade_subjects"].select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    projects = db["projects"].select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), F.col("trade_subject_id").alias("client_id"))
    return db["tasks"].select(F.col("id").alias("task_id"), "project_id").distinct().join(projects.join(clients, "client_id"), "project_id")


def uninvoiced_work(db: Db) -> DataFrame:
    """Entries and seconds not invoiced yet per project; an entry across midnight counts negative, as in the reports."""
    entries = db["day_entries"].where(_billable()).select("id", "task_id", duration().alias("_seconds")).dropDuplicates(["id"])
    per_task = entries.groupBy("task_id").agg(F.count("*").alias("_entries"), F.sum("_seconds").alias("_seconds"))
    project = ["project_id", "project_name", "client_id", "client_name"]
    return per_task.join(_clients_of_tasks(db), "task_id").groupBy(*project).agg(F.sum("_entries").alias("entries"), F.sum("_seconds").alias("total"))


def with_billed_entries(db: Db) -> DataFrame:
    """``day_entries`` with every entry that :func:`uninvoiced_work` counts marked as invoiced."""
    billed = _clients_of_tasks(db).select("task_id", F.lit(True).alias("_has_client")).distinct()
    invoiced = F.when(_billable() & F.col("_has_client"), True).otherwise(F.col("invoiced"))
    entries = db["day_entries"]
    return entries.join(billed, "task_id", "left").withColumn("invoiced", invoiced).select(*entries.columns)


def duplicate_tasks(db: Db) -> DataFrame:
    """``task_id`` and ``kept_id`` of tasks to be merged into another of the same name.

    Names are compared in lower case.  Tasks of one project are merged, and
    those without a project join the task of the only project that has their
    name, or else each other.  The smallest id is kept, but one with a project first.
    Ids that several rows share take no part.
    """
    single = db["tasks"].groupBy("id").agg(F.count("*").alias("_rows"), F.first("name").alias("name"), F.first("project_id").alias("project_id"))
    named = single.where("_rows = 1 and name <> ''").select("id", name_key("name").alias("name"), "project_id")
    projects = named.groupBy("name").agg(F.min("project_id").alias("_first"), F.max("project_id").alias("_last"))
    only = F.when(F.col("_first") == F.col("_last"), F.col("_first"))
    placed = named.join(projects, "name").select("id", "name", F.coalesce("project_id", only).alias("_project"), F.when(F.col("project_id").isNotNull(), F.col("id")).alias("_with_project"))
    kept = placed.groupBy("name", F.coalesce("_project", F.lit(-1)).alias("_group"), F.col("_project").isNull().alias("_none")).agg(F.coalesce(F.min("_with_project"), F.min("id")).alias("kept_id"))
    same = ["name", "_group", "_none"]
    merged = placed.select("id", "name", F.coalesce("_project", F.lit(-1)).alias("_group"), F.col("_project").isNull().alias("_none")).join(kept, same)
    return merged.where("id <> kept_id").select(F.col("id").alias("task_id"), "kept_id")


def with_entry_counts(db: Db, merged: DataFrame) -> DataFrame:
    """``merged`` with ``entries``, the number of work entries booked on each merged task."""
    booked = db["day_entries"].select("id", "task_id").join(merged, "task_id", "left_semi").distinct()
    return merged.join(booked.groupBy("task_id").agg(F.count("*").alias("entries")), "task_id", "left").fillna(0, ["entries"])


def with_tasks_merged(db: Db, merged: DataFrame) -> Db:
    """``tasks`` without the merged ones, and ``day_entries`` pointing at those that were kept."""
    entries = db["day_entries"]
    kept = entries.join(merged.select("task_id", "kept_id"), "task_id", "left").withColumn("task_id", F.coalesce("kept_id", "task_id"))
    return {
        "tasks": db["tasks"].join(merged.select(F.col("task_id").alias("id")), "id", "left_anti"),
        "day_entries": kept.select(*entries.columns),
    }
