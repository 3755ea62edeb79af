"""Time reports over stored work intervals.

Every report counts *closed* entries (``start`` and ``stop`` present) whose
task, the task's project and the project's client all exist (inner joins
through ``tasks``, ``projects`` and ``trade_subjects``).  Each joined
combination counts, so an entry stored twice counts twice and a task id
stored twice contributes once per stored task row.  A duration is
``stop - start`` in seconds, negative across midnight unless
``wrap_midnight`` is set.

Plan shape (the same for all reports): the fact table is aggregated first,
at the report's own date grain and per ``task_id``, so the large scan ends
in a map-side-combined aggregate and a hot task holds at most one row per
date bucket.  The aggregated rows are then joined to the *task chain*
(task → project → client, collapsed to one row per distinct chain with its
multiplicity) and, when the report is coarser than a task, aggregated once
more at its grain.  No report is computed from another, so stacked sums
never cost stacked shuffles.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.columns import duration

Db = dict[str, DataFrame]

def _as_of(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


# Optional entry of the tables: the task chain, shared by all reports of one job.
CHAIN = "task_chain"


def task_chain(db: Db) -> DataFrame:
    """Task rows with their project and client, inner joined; one row per task row."""
    if CHAIN in db:
        return db[CHAIN]
    tasks = db["tasks"].select(
        F.col("id").alias("task_id"),
        F.col("name").alias("task_name"),
        "link",
        "project_id",
    )
    projects = db["projects"].select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project_name"),
        F.col("trade_subject_id").alias("client_id"),
    )
    clients = db["trade_subjects"].select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    return tasks.join(projects, "project_id").join(clients, "client_id")


def closed_entries(db: Db, date_filter: Column | None = None) -> DataFrame:
    """Entries that can count: closed and with a task id."""
    de = db["day_entries"]
    cond = F.col("start").isNotNull() & F.col("stop").isNotNull() & F.col("task_id").isNotNull()
    if date_filter is not None:
        cond = cond & date_filter
    return de.where(cond)


# Optional entry of the tables: seconds of closed entries per date and task,
# shared by all reports of one job (see :func:`with_daily_seconds`).
DAILY = "day_task_seconds"


def daily_seconds(db: Db) -> DataFrame:
    """Seconds of closed entries per date and task id (``date, task_id, _seconds``)."""
    return closed_entries(db).groupBy("date", "task_id").agg(F.sum(duration()).alias("_seconds"))


def with_daily_seconds(db: Db, daily: DataFrame, chain: DataFrame | None = None) -> Db:
    """The tables plus a precomputed :func:`daily_seconds` (and optionally :func:`task_chain`),
    which every report then reads instead of the fact table (and the three dimension joins)."""
    shared = {**db, DAILY: daily}
    if chain is not None:
        shared[CHAIN] = chain
    return shared


def _time_by(
    db: Db,
    date_keys: list[tuple[str, Column]],
    chain_keys: list[str],
    total_name: str,
    wrap_midnight: bool = False,
    date_filter: Column | None = None,
) -> DataFrame:
    date_names = [name for name, _ in date_keys]
    grain = [expr.alias(name) for name, expr in date_keys]
    if DAILY in db and not wrap_midnight:
        daily = db[DAILY] if date_filter is None else db[DAILY].where(date_filter)
        pre = daily.groupBy(*grain, "task_id").agg(F.sum("_seconds").alias("_seconds"))
    else:
        entries = closed_entries(db, date_filter)
        pre = entries.groupBy(*grain, "task_id").agg(F.sum(duration(wrap_midnight=wrap_midnight)).alias("_seconds"))
    chain = task_chain(db).groupBy("task_id", *[k for k in chain_keys if k != "task_id"]).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    joined = pre.join(chain, "task_id")
    weighted = F.col("_seconds") * F.col("_copies")
    if "task_id" in chain_keys:
        # Rows are already unique per date grain and chain row.
        return joined.select(*date_names, *chain_keys, weighted.alias(total_name))
    return joined.groupBy(*date_names, *chain_keys).agg(F.sum(weighted).alias(total_name))


_DAY_CHAIN = ["client_id", "project_id", "task_id", "client_name", "project_name", "task_name"]
_PROJECT_CHAIN = ["client_id", "project_id", "client_name", "project_name"]
_DAY_COLUMNS = _DAY_CHAIN + ["date", "total"]
_MONTH_COLUMNS = ["client_id", "project_id", "year", "month", "client_name", "project_name", "sum"]
_YEAR_COLUMNS = ["client_id", "project_id", "year", "client_name", "project_name", "sum"]


def _month_order():
    return [F.col("year").asc_nulls_last(), F.col("month").desc_nulls_first()]


def _day_time(db: Db, wrap_midnight: bool = False, date_filter: Column | None = None) -> DataFrame:
    return _time_by(db, [("date", F.col("date"))], _DAY_CHAIN, "total", wrap_midnight, date_filter).select(
        *_DAY_COLUMNS
    )


def day_time_reports(db: Db, wrap_midnight: bool = False, ordered: bool = True) -> DataFrame:
    """Seconds worked per date and task, with task, project and client; latest date first."""
    out = _day_time(db, wrap_midnight)
    return out.orderBy(F.col("date").desc_nulls_first()) if ordered else out


def day_overview(db: Db, ordered: bool = True, wrap_midnight: bool = False) -> DataFrame:
    """Seconds worked per date; a NULL date is its own row and sorts first."""
    out = _time_by(db, [("date", F.col("date"))], [], "total", wrap_midnight).select("date", "total")
    return out.orderBy(F.col("date").desc_nulls_first()) if ordered else out


def recent_days(db: Db, n: int = 7) -> DataFrame:
    """The ``n`` latest dates of the day overview (NULL counts as the latest)."""
    return day_overview(db, ordered=False).orderBy(F.col("date").desc_nulls_first()).limit(n)


def today(db: Db, as_of=None) -> DataFrame:
    """The day report of the reporting day."""
    day = _as_of(as_of)
    return _day_time(db, date_filter=F.col("date") == day)


def today_stuff(db: Db, as_of=None) -> DataFrame:
    """Every stored entry of the reporting day, running ones and task-less ones included."""
    return db["day_entries"].where(F.col("date") == _as_of(as_of))


def recent_tasks(db: Db, n: int = 3) -> DataFrame:
    """The ``n`` tasks with the highest ids."""
    return db["tasks"].orderBy(F.col("id").desc()).limit(n)


def _month_time(db: Db, date_filter: Column | None = None) -> DataFrame:
    keys = [("year", F.year("date")), ("month", F.month("date"))]
    return _time_by(db, keys, _PROJECT_CHAIN, "sum", date_filter=date_filter).select(*_MONTH_COLUMNS)


def month_time_reports(db: Db, ordered: bool = True) -> DataFrame:
    """Seconds per calendar month and project; year ascending, month descending."""
    out = _month_time(db)
    return out.orderBy(*_month_order()) if ordered else out


def month_overview(db: Db, ordered: bool = True) -> DataFrame:
    keys = [("year", F.year("date")), ("month", F.month("date"))]
    out = _time_by(db, keys, [], "sum").select("year", "month", "sum")
    return out.orderBy(*_month_order()) if ordered else out


def _month_range(as_of) -> Column:
    first = F.trunc(_as_of(as_of), "month")
    return (F.col("date") >= first) & (F.col("date") < F.add_months(first, 1))


def this_month(db: Db, as_of=None) -> DataFrame:
    """Month report of the reporting month, every day of it included.

    The month is written as a date range so the filter reaches the scan.
    """
    return _month_time(db, date_filter=_month_range(as_of))


def _year_time(db: Db, date_filter: Column | None = None) -> DataFrame:
    return _time_by(db, [("year", F.year("date"))], _PROJECT_CHAIN, "sum", date_filter=date_filter).select(
        *_YEAR_COLUMNS
    )


def year_time_reports(db: Db, ordered: bool = True) -> DataFrame:
    out = _year_time(db)
    return out.orderBy(F.col("year").desc_nulls_first()) if ordered else out


def year_overview(db: Db, ordered: bool = True) -> DataFrame:
    out = _time_by(db, [("year", F.year("date"))], [], "sum").select("year", "sum")
    return out.orderBy(F.col("year").desc_nulls_first()) if ordered else out


def this_year(db: Db, as_of=None) -> DataFrame:
    first = F.trunc(_as_of(as_of), "year")
    in_year = (F.col("date") >= first) & (F.col("date") < F.add_months(first, 12))
    return _year_time(db, date_filter=in_year)


def task_overview(db: Db, wrap_midnight: bool = False) -> DataFrame:
    """All-time seconds per task row group (id, name, link, project); ids are not shown."""
    keys = ["task_id", "task_name", "link", "project_id", "project_name", "client_id", "client_name"]
    return _time_by(db, [], keys, "total", wrap_midnight).select(
        "client_id", "client_name", "project_id", "project_name", "task_name", "total", "link"
    )


def project_overview(db: Db) -> DataFrame:
    return _time_by(db, [], _PROJECT_CHAIN, "sum").select(
        "client_id", "project_id", "client_name", "project_name", "sum"
    )


def client_overview(db: Db, per_client: bool = False) -> DataFrame:
    """Seconds per client.

    By default one row per client *and project*, with the project hidden,
    so a client with two projects has two rows.  ``per_client`` merges them.
    """
    if per_client:
        return _time_by(db, [], ["client_id", "client_name"], "sum").select("client_id", "client_name", "sum")
    return project_overview(db).select("client_id", "client_name", "sum")


def current_task(db: Db, by: tuple[str, ...] = ()) -> DataFrame:
    """The newest running entry (highest id) whose task chain is complete.

    With ``by`` (for example ``("worker_id",)``) there is one such entry per
    timeline, picked with a partial aggregate rather than a window, so a
    worker with many running entries is never gathered into one task.
    """
    entries = db["day_entries"].where(F.col("stop").isNull() & F.col("task_id").isNotNull())
    chain = task_chain(db).select(*_DAY_CHAIN)
    joined = entries.select("id", "task_id", *by).join(chain, "task_id")
    if not by:
        return joined.orderBy(F.col("id").desc()).limit(1).select(*_DAY_CHAIN)
    best = F.max_by(F.struct(*_DAY_CHAIN), F.col("id"))
    return joined.groupBy(*by).agg(best.alias("_best")).select(*by, *[F.col(f"_best.{c}").alias(c) for c in _DAY_CHAIN])


def current_task_names(db: Db, by: tuple[str, ...] = ()) -> DataFrame:
    return current_task(db, by).select(*by, "task_name", "project_name")


TIME_REPORT_TOTALS = {
    "day_time_reports": ("total", lambda db: day_time_reports(db, ordered=False)),
    "day_overview": ("total", lambda db: day_overview(db, ordered=False)),
    "month_time_reports": ("sum", lambda db: month_time_reports(db, ordered=False)),
    "month_overview": ("sum", lambda db: month_overview(db, ordered=False)),
    "year_time_reports": ("sum", lambda db: year_time_reports(db, ordered=False)),
    "year_overview": ("sum", lambda db: year_overview(db, ordered=False)),
    "task_overview": ("total", task_overview),
    "project_overview": ("sum", project_overview),
    "client_overview": ("sum", client_overview),
}


def time_report_totals(db: Db) -> DataFrame:
    """Grand total of every time report; all of them must agree.

    Each total is one global aggregate over its report, and the reports
    share their scans of the fact table through Spark's exchange reuse.
    """
    parts = [
        build(db).agg(F.sum(col).alias("total")).select(F.lit(name).alias("report_name"), "total")
        for name, (col, build) in TIME_REPORT_TOTALS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
