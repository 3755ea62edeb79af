"""Every report equals its reference SQL over the small stored tables."""

import pytest

from tests.conftest import assert_same_rows
from workledger.operators import money_sql as msql
from workledger.operators import time_reports_sql as tsql
from workledger.plans import jobs

REPORTING_DAY = "2025-06-30"

CASES = [
    (jobs.day_time_reports, tsql.SECONDS_PER_DAY_AND_TASK),
    (jobs.day_time_reports_wrapped, tsql.WRAPPED_SECONDS_PER_DAY_AND_TASK),
    (jobs.day_overview, tsql.SECONDS_PER_DAY),
    (jobs.recent_days, tsql.SEVEN_LATEST_DAYS),
    (jobs.today, tsql.seconds_per_task_on(REPORTING_DAY)),
    (jobs.today_stuff, tsql.entries_on(REPORTING_DAY)),
    (jobs.recent_tasks, tsql.THREE_NEWEST_TASKS),
    (jobs.current_task, tsql.NEWEST_RUNNING_TASK),
    (jobs.current_task_by_worker, tsql.NEWEST_RUNNING_TASK_PER_WORKER),
    (jobs.current_task_names, tsql.NEWEST_RUNNING_TASK_NAMES),
    (jobs.current_task_names_by_worker, tsql.NEWEST_RUNNING_TASK_NAMES_PER_WORKER),
    (jobs.month_time_reports, tsql.SECONDS_PER_MONTH_AND_PROJECT),
    (jobs.month_overview, tsql.SECONDS_PER_MONTH),
    (jobs.this_month, tsql.seconds_per_project_in_month_of(REPORTING_DAY)),
    (jobs.year_time_reports, tsql.SECONDS_PER_YEAR_AND_PROJECT),
    (jobs.year_overview, tsql.SECONDS_PER_YEAR),
    (jobs.this_year, tsql.seconds_per_project_in_year_of(REPORTING_DAY)),
    (jobs.task_overview, tsql.SECONDS_PER_TASK),
    (jobs.task_overview_wrapped, tsql.WRAPPED_SECONDS_PER_TASK),
    (jobs.project_overview, tsql.SECONDS_PER_PROJECT),
    (jobs.client_overview, tsql.SECONDS_PER_CLIENT_AND_PROJECT),
    (jobs.client_overview_per_client, tsql.SECONDS_PER_CLIENT),
    (jobs.time_report_totals, tsql.GRAND_TOTAL_PER_REPORT),
    (jobs.incoming_invoices, msql.INVOICES_RECEIVED_BY_OWN_PARTIES),
    (jobs.outgoing_invoices, msql.INVOICES_ISSUED_BY_OWN_PARTIES_IN_CZK),
    (jobs.incoming_payments, msql.PAYMENTS_RECEIVED_BY_OWN_PARTIES),
    (jobs.outgoing_payments, msql.PAYMENTS_SENT_BY_OWN_PARTIES),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)
