"""Reference SQL for the loading, publishing and tracking jobs (DuckDB
dialect), over the stored tables registered under their own names.  The
job's written output is compared with these statements in tests.
"""

from workledger.operators import money_sql as m
from workledger.operators import time_reports_sql as t
from workledger.operators import tracking_sql as r
from workledger.schema import ALL_TABLES

STORED = (
    "trade_subjects",
    "currencies",
    "banks",
    "exchange_rates",
    "invoices",
    "payments",
    "invoice_payments",
    "projects",
    "task_types",
    "tasks",
    "day_entries",
    "commands",
)

ROWS_PER_TABLE = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS rows FROM {name}"
    if name in STORED
    else f"SELECT '{name}' AS table_name, CAST(0 AS BIGINT) AS rows"
    for name in ALL_TABLES
)

STORED_ENTRIES = "SELECT id, task_id, date, start, stop, invoiced, worker_id FROM day_entries"


def report_sql(day: str) -> dict[str, str]:
    """The statement of each of the twenty reports for reporting day ``day``."""
    return {
        "incoming_invoices": m.INVOICES_RECEIVED_BY_OWN_PARTIES,
        "outgoing_invoices": m.INVOICES_ISSUED_BY_OWN_PARTIES_IN_CZK,
        "incoming_payments": m.PAYMENTS_RECEIVED_BY_OWN_PARTIES,
        "outgoing_payments": m.PAYMENTS_SENT_BY_OWN_PARTIES,
        "recent_tasks": t.THREE_NEWEST_TASKS,
        "today_stuff": t.entries_on(day),
        "current_task": t.NEWEST_RUNNING_TASK,
        "day_time_reports": t.SECONDS_PER_DAY_AND_TASK,
        "day_overview": t.SECONDS_PER_DAY,
        "recent_days": t.SEVEN_LATEST_DAYS,
        "today": t.seconds_per_task_on(day),
        "month_time_reports": t.SECONDS_PER_MONTH_AND_PROJECT,
        "month_overview": t.SECONDS_PER_MONTH,
        "this_month": t.seconds_per_project_in_month_of(day),
        "year_time_reports": t.SECONDS_PER_YEAR_AND_PROJECT,
        "year_overview": t.SECONDS_PER_YEAR,
        "this_year": t.seconds_per_project_in_year_of(day),
        "task_overview": t.SECONDS_PER_TASK,
        "project_overview": t.SECONDS_PER_PROJECT,
        "client_overview": t.SECONDS_PER_CLIENT_AND_PROJECT,
    }


def rows_per_report(day: str, label: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, CAST(count(*) AS BIGINT) AS rows FROM ({sql}) x"
        for name, sql in report_sql(day).items()
    )


ENTRIES_AFTER_INGEST = r.ENTRIES_AFTER_REPLAY_PER_WORKER.replace(
    "FROM day_entries d LEFT JOIN", "FROM (SELECT DISTINCT * FROM day_entries) d LEFT JOIN"
)

ENTRIES_AFTER_MONTHLY_RUNS = r.ENTRIES_AFTER_REPLAY_PER_WORKER
