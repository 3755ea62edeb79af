"""Ready-to-run jobs: each takes a Spark session and the folder of the stored
tables (``{source}/{table}.parquet``) and returns a DataFrame.

Jobs load only the tables they read.  Reports about "today", "this month"
or "this year" use the reporting day of :func:`reporting_day` (the newest
stored entry's date unless given).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from workledger.operators import checks, ids, money, tasks, time_reports, tracking
from workledger.plans import ingest, reports
from workledger.plans.reports import reporting_day
from workledger.schema import ALL_TABLES, CORE_TABLES, TABLES
from workledger.session import checkpoint_root, new_scratch_dir
from workledger.sources import sinks
from workledger.sources.tables import load_stored, table_row_counts
from workledger.sources.tables import load_tables as read_tables

TIME_TABLES = ("day_entries", "tasks", "projects", "trade_subjects")
INVOICE_TABLES = ("invoices", "trade_subjects", "currencies", "exchange_rates")
PAYMENT_TABLES = ("payments", "invoice_payments", "exchange_rates", "trade_subjects", "currencies")


def _load(spark: SparkSession, source: str, names) -> dict[str, DataFrame]:
    checkpoint_root(spark)
    return read_tables(spark, source, names)


# Time reports -------------------------------------------------------------


def day_time_reports(spark: SparkSession, source: str) -> DataFrame:
    """Seconds worked per date and task, with project and client; latest date first."""
    return time_reports.day_time_reports(_load(spark, source, TIME_TABLES))


def day_time_reports_wrapped(spark: SparkSession, source: str) -> DataFrame:
    """As day_time_reports, with intervals across midnight counted modulo one day."""
    return time_reports.day_time_reports(_load(spark, source, TIME_TABLES), wrap_midnight=True)


def day_overview(spark: SparkSession, source: str) -> DataFrame:
    """Seconds worked per date over closed entries with a full chain; latest first."""
    return time_reports.day_overview(_load(spark, source, TIME_TABLES))


def recent_days(spark: SparkSession, source: str, n: int = 7) -> DataFrame:
    """The n latest dates of the day overview (a NULL date counts as the latest)."""
    return time_reports.recent_days(_load(spark, source, TIME_TABLES), n)


def today(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The day report of the reporting day."""
    db = _load(spark, source, TIME_TABLES)
    return time_reports.today(db, reporting_day(db, as_of))


def today_stuff(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Every stored entry of the reporting day, running and task-less ones included."""
    db = _load(spark, source, ("day_entries",))
    return time_reports.today_stuff(db, reporting_day(db, as_of))


def recent_tasks(spark: SparkSession, source: str, n: int = 3) -> DataFrame:
    """The n tasks with the highest ids."""
    return time_reports.recent_tasks(_load(spark, source, ("tasks",)), n)


def current_task(spark: SparkSession, source: str) -> DataFrame:
    """The newest running entry whose task, project and client exist, with their names."""
    return time_reports.current_task(_load(spark, source, TIME_TABLES))


def current_task_by_worker(spark: SparkSession, source: str) -> DataFrame:
    """current_task once per worker."""
    return time_reports.current_task(_load(spark, source, TIME_TABLES), by=("worker_id",))


def current_task_names(spark: SparkSession, source: str) -> DataFrame:
    """Task and project name of the current task."""
    return time_reports.current_task_names(_load(spark, source, TIME_TABLES))


def current_task_names_by_worker(spark: SparkSession, source: str) -> DataFrame:
    """Task and project name of each worker's current task."""
    return time_reports.current_task_names(_load(spark, source, TIME_TABLES), by=("worker_id",))


def month_time_reports(spark: SparkSession, source: str) -> DataFrame:
    """Seconds per calendar month and project; year ascending, month descending."""
    return time_reports.month_time_reports(_load(spark, source, TIME_TABLES))


def month_overview(spark: SparkSession, source: str) -> DataFrame:
    """Seconds per calendar month."""
    return time_reports.month_overview(_load(spark, source, TIME_TABLES))


def this_month(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The month report of the reporting month, all of its days included."""
    db = _load(spark, source, TIME_TABLES)
    return time_reports.this_month(db, reporting_day(db, as_of))


def year_time_reports(spark: SparkSession, source: str) -> DataFrame:
    """Seconds per calendar year and project; latest year first."""
    return time_reports.year_time_reports(_load(spark, source, TIME_TABLES))


def year_overview(spark: SparkSession, source: str) -> DataFrame:
    """Seconds per calendar year."""
    return time_reports.year_overview(_load(spark, source, TIME_TABLES))


def this_year(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """The year report of the reporting year."""
    db = _load(spark, source, TIME_TABLES)
    return time_reports.this_year(db, reporting_day(db, as_of))


def task_overview(spark: SparkSession, source: str) -> DataFrame:
    """All-time seconds per task row group, with link, project and client."""
    return time_reports.task_overview(_load(spark, source, TIME_TABLES))


def task_overview_wrapped(spark: SparkSession, source: str) -> DataFrame:
    """As task_overview, with intervals across midnight counted modulo one day."""
    return time_reports.task_overview(_load(spark, source, TIME_TABLES), wrap_midnight=True)


def project_overview(spark: SparkSession, source: str) -> DataFrame:
    """All-time seconds per project, with its client."""
    return time_reports.project_overview(_load(spark, source, TIME_TABLES))


def client_overview(spark: SparkSession, source: str) -> DataFrame:
    """All-time seconds per client and project, the project hidden."""
    return time_reports.client_overview(_load(spark, source, TIME_TABLES))


def client_overview_per_client(spark: SparkSession, source: str) -> DataFrame:
    """All-time seconds per client, one row per client."""
    return time_reports.client_overview(_load(spark, source, TIME_TABLES), per_client=True)


def time_report_totals(spark: SparkSession, source: str) -> DataFrame:
    return time_reports.time_report_totals(_load(spark, source, TIME_TABLES))


# Money reports ------------------------------------------------------------


def incoming_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Invoices received by an own party, with supplier name and currency."""
    return money.incoming_invoices(_load(spark, source, INVOICE_TABLES))


def outgoing_invoices(spark: SparkSession, source: str) -> DataFrame:
    """Invoices issued by an own party, with client name and amounts in CZK."""
    return money.outgoing_invoices(_load(spark, source, INVOICE_TABLES))


def incoming_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments received by an own party, with payer name and allocated CZK."""
    return money.incoming_payments(_load(spark, source, PAYMENT_TABLES))


def outgoing_payments(spark: SparkSession, source: str) -> DataFrame:
    """Payments sent by an own party, with payee name and allocated CZK."""
    return money.outgoing_payments(_load(spark, source, PAYMENT_TABLES))


# Integrity checks ---------------------------------------------------------


def _declared(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    return _load(spark, source, TABLES)


def check_not_null(spark: SparkSession, source: str) -> DataFrame:
    """NULLs in required columns and ids."""
    return checks.check_not_null(_declared(spark, source))


def check_unique(spark: SparkSession, source: str) -> DataFrame:
    """Rows whose id (or task type name) is stored more than once."""
    return checks.check_unique(_declared(spark, source))


def check_foreign_keys(spark: SparkSession, source: str) -> DataFrame:
    """References without a parent row."""
    return checks.check_foreign_keys(_declared(spark, source))


def check_enums(spark: SparkSession, source: str) -> DataFrame:
    """Enumerated values outside their allowed set."""
    return checks.check_enums(_declared(spark, source))


def check_lengths(spark: SparkSession, source: str) -> DataFrame:
    """Strings over their declared length, trailing spaces aside."""
    return checks.check_lengths(_declared(spark, source))


def validate_and_quarantine(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Split every stored table into clean and quarantined rows below ``target``
    (a new folder below the checkpoint root when not given)."""
    checkpoint_root(spark)
    target = target or new_scratch_dir(spark, "quarantine")
    return checks.validate_and_quarantine(spark, load_stored(spark, source), target)


# Task lookup and tracking -------------------------------------------------

TRACKING_TABLES = ("commands", "tasks", "day_entries")
BY_WORKER = ("worker_id",)


def search_tasks(spark: SparkSession, source: str, term: str = "Review") -> DataFrame:
    """Tasks with a project whose name contains the term (A-Z of the term lower-cased)."""
    return tasks.search_tasks(_load(spark, source, ("tasks", "projects")), term)


def search_tasks_ignore_case(spark: SparkSession, source: str, term: str = "Review") -> DataFrame:
    """Tasks with a project whose name contains the term in any case."""
    return tasks.search_tasks(_load(spark, source, ("tasks", "projects")), term, ignore_case=True)


def resolve_task_ids(spark: SparkSession, source: str) -> DataFrame:
    """Each named command looked up among the stored tasks, ignoring case."""
    return tasks.resolve_task_ids(_load(spark, source, ("commands", "tasks")))


def create_tasks(spark: SparkSession, source: str) -> DataFrame:
    """A bare task for every accepted named start whose name matches no stored task."""
    return tasks.create_tasks(_load(spark, source, ("commands", "tasks")))


def _outcome(spark: SparkSession, target: str | None) -> str:
    """Where a tracking job writes: ``target``, or a new folder below the checkpoint root."""
    return target or new_scratch_dir(spark, "tracked")


def find_or_create_tasks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The outcome of every accepted named start: found, created or rejected.

    The created tasks are written below ``target`` as rows to append to ``tasks``.
    """
    _, resolved, created = tasks.find_or_create_tasks(_load(spark, source, ("commands", "tasks")))
    sinks.stored(created, _outcome(spark, target), "tasks")
    return resolved


def replay_created_tasks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The tasks replaying the log creates, one per new name, as written below ``target``."""
    _, _, created = tasks.find_or_create_tasks(_load(spark, source, ("commands", "tasks")))
    return sinks.stored(created, _outcome(spark, target), "tasks")


def open_entries(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """New running entries for the accepted starts, as written below ``target``."""
    opened = tracking.open_entries(_load(spark, source, TRACKING_TABLES))
    return sinks.stored(opened, _outcome(spark, target), "day_entries")


def stop_entries(spark: SparkSession, source: str, target: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Stored entries with every running one closed at the first stop command, as written below ``target``."""
    stopped = tracking.stop_entries(_load(spark, source, ("commands", "day_entries")), by=by)
    return sinks.stored(stopped, _outcome(spark, target), "day_entries")


def stop_entries_by_worker(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """As stop_entries, per worker."""
    return stop_entries(spark, source, target, BY_WORKER)


def replay_commands(spark: SparkSession, source: str, target: str | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Stored entries after applying the command log as one timeline, plus new entries.

    They are written below ``target``, and beside them the created tasks, as rows to append to ``tasks``.
    """
    target = _outcome(spark, target)
    replayed = tracking.replay_commands(_load(spark, source, TRACKING_TABLES), by=by)
    sinks.stored(replayed["created"], target, "tasks")
    return sinks.stored(replayed["day_entries"], target, "day_entries")


def replay_commands_by_worker(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """As replay_commands, with one timeline per worker."""
    return replay_commands(spark, source, target, BY_WORKER)


def replay_rejected_commands(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Commands the replay does not apply, with the reason, as written below ``target``."""
    rejected = tracking.rejected_commands(_load(spark, source, ("commands", "tasks")))
    return sinks.stored(rejected, _outcome(spark, target), "rejected")


def assign_ids(spark: SparkSession, source: str) -> DataFrame:
    """Ids above the stored entries for the distinct timed start commands, in (ts, seq) order."""
    db = _load(spark, source, ("commands", "day_entries"))
    starts = tasks.distinct_commands(tasks.timed_starts(db["commands"]).select("seq", "ts"))
    return ids.assign_ids(starts, ["ts", "seq"], ids.max_id(db["day_entries"])).select("seq", "id")


# Loading, writing and publishing ------------------------------------------


def load_tables(spark: SparkSession, source: str) -> DataFrame:
    """Row count of every declared table and the command log; absent tables count 0."""
    return table_row_counts(_load(spark, source, None))


def write_tables(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy the stored tables to a new location and read ``day_entries`` back from it."""
    names = list(ALL_TABLES)
    target = target or new_scratch_dir(spark, "tables")
    sinks.write_tables(_load(spark, source, names), target, source=source)
    return sinks.read_written(spark, target, "day_entries")


def register_views(spark: SparkSession, source: str, as_of=None) -> DataFrame:
    """Register tables and reports as views, then count each report's rows through SQL."""
    db = _load(spark, source, ALL_TABLES)
    reports.register_views(spark, db, as_of)
    return reports.view_row_counts(spark, list(reports.REPORTS))


def refresh_reports(spark: SparkSession, source: str, target: str | None = None, as_of=None) -> DataFrame:
    """Write each of the twenty reports as its own table; counts read back from them."""
    db = _load(spark, source, [*CORE_TABLES, "commands"])
    return reports.refresh_reports(spark, db, target or new_scratch_dir(spark, "reports"), as_of)


def ingest_command_log(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Apply the stored command log per worker and write the updated tables as a new version."""
    log = _load(spark, source, ("commands",))["commands"]
    return ingest.ingest_command_log(spark, source, log, state or new_scratch_dir(spark, "tracking"))


def replay_commands_incremental(spark: SparkSession, source: str, state: str | None = None) -> DataFrame:
    """Apply the stored command log one month at a time, each run continuing from the last."""
    log = _load(spark, source, ("commands",))["commands"]
    return ingest.replay_month_by_month(spark, source, log, state or new_scratch_dir(spark, "monthly"))
