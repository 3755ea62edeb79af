"""The twenty reports as one registry, plus the jobs that publish them.

A report is a function of the loaded tables and the reporting day.  The
registry lets a job build every report from one set of loaded tables.  The
publishing jobs first write the seconds per date and task once, and every
time report aggregates that small table at its own grain, so the fact
table is scanned once per job; no report is derived from another report's
output.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import money, time_reports
from workledger.session import materialize

Db = dict[str, DataFrame]

ReportBuilder = Callable[[Db, dt.date], DataFrame]

PARALLEL_WRITES = 4

REPORTS: dict[str, ReportBuilder] = {
    "incoming_invoices": lambda db, day: money.incoming_invoices(db),
    "outgoing_invoices": lambda db, day: money.outgoing_invoices(db),
    "incoming_payments": lambda db, day: money.incoming_payments(db),
    "outgoing_payments": lambda db, day: money.outgoing_payments(db),
    "recent_tasks": lambda db, day: time_reports.recent_tasks(db),
    "today_stuff": lambda db, day: time_reports.today_stuff(db, day),
    "current_task": lambda db, day: time_reports.current_task(db),
    "day_time_reports": lambda db, day: time_reports.day_time_reports(db),
    "day_overview": lambda db, day: time_reports.day_overview(db),
    "recent_days": lambda db, day: time_reports.recent_days(db),
    "today": lambda db, day: time_reports.today(db, day),
    "month_time_reports": lambda db, day: time_reports.month_time_reports(db),
    "month_overview": lambda db, day: time_reports.month_overview(db),
    "this_month": lambda db, day: time_reports.this_month(db, day),
    "year_time_reports": lambda db, day: time_reports.year_time_reports(db),
    "year_overview": lambda db, day: time_reports.year_overview(db),
    "this_year": lambda db, day: time_reports.this_year(db, day),
    "task_overview": lambda db, day: time_reports.task_overview(db),
    "project_overview": lambda db, day: time_reports.project_overview(db),
    "client_overview": lambda db, day: time_reports.client_overview(db),
}


def reporting_day(db: Db, as_of: dt.date | str | None = None) -> dt.date:
    """The day the day, month and year reports are about.

    An explicit ``as_of`` wins.  Otherwise it is the date of the newest
    stored entry, so that reports over a snapshot of the tables are the
    same whenever they run.  The day is a literal in the plan, so its
    filter reaches the Parquet scan and prunes date partitions.
    """
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    if as_of is not None:
        return as_of
    newest = db["day_entries"].agg(F.max("date")).first()[0]
    return newest if newest is not None else dt.date.today()


def shared_inputs(db: Db) -> Db:
    """The tables plus the seconds per date and task and the task chain, written once.

    Every time report then aggregates the small daily table at its own
    grain and reads the chain, instead of scanning the fact table and
    joining the three dimensions again.
    """
    daily = materialize(time_reports.daily_seconds(db), "daily-seconds")
    chain = materialize(time_reports.task_chain(db), "task-chain")
    return time_reports.with_daily_seconds(db, daily, chain)


def register_views(spark: SparkSession, db: Db, as_of: dt.date | str | None = None) -> list[str]:
    """Register every table and every report as a temporary view by its name."""
    day = reporting_day(db, as_of)
    for name, df in db.items():
        df.createOrReplaceTempView(name)
    shared = shared_inputs(db)
    for name, build in REPORTS.items():
        build(shared, day).createOrReplaceTempView(name)
    return list(db) + list(REPORTS)


def view_row_counts(spark: SparkSession, names) -> DataFrame:
    """Row count of each named view, queried through SQL."""
    sql = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)


def refresh_reports(spark: SparkSession, db: Db, target: str, as_of: dt.date | str | None = None) -> DataFrame:
    """Compute all reports and write each as its own Parquet table below ``target``.

    Each report replaces its previous version whole (overwrite of its own
    folder), so a rerun with the same inputs writes the same rows.  The
    result is read back from the written tables: one row per report with
    its row count.
    """
    day = reporting_day(db, as_of)
    target = target.rstrip("/")
    shared = shared_inputs(db)

    def publish(item):
        name, build = item
        build(shared, day).write.mode("overwrite").parquet(f"{target}/{name}.parquet")

    # The reports are independent jobs; a few run at once to keep executors busy.
    with ThreadPoolExecutor(max_workers=PARALLEL_WRITES) as pool:
        list(pool.map(publish, REPORTS.items()))
    parts = [
        spark.read.parquet(f"{target}/{name}.parquet")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("report_name"), "rows")
        for name in REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
