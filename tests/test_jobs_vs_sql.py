"""Loading, publishing and tracking jobs equal their reference SQL."""

import pytest

from tests.conftest import assert_same_rows, data_dir, rows_of
from workledger.plans import jobs
from workledger.plans import jobs_sql as q

DAY = "2025-06-30"

CASES = [
    (jobs.load_tables, q.ROWS_PER_TABLE),
    (jobs.write_tables, q.STORED_ENTRIES),
    (jobs.register_views, q.rows_per_report(DAY, "view_name")),
    (jobs.refresh_reports, q.rows_per_report(DAY, "report_name")),
    (jobs.ingest_command_log, q.ENTRIES_AFTER_INGEST),
    (jobs.replay_commands_incremental, q.ENTRIES_AFTER_MONTHLY_RUNS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, small_dir, duck_small, job, sql):
    assert_same_rows(job(spark, small_dir), duck_small, sql)


def test_ingest_rerun_changes_nothing(spark, tmp_path):
    source = data_dir("sf0.001")
    state = str(tmp_path / "state")
    first = rows_of(jobs.ingest_command_log(spark, source, state))
    again = rows_of(jobs.ingest_command_log(spark, source, state))
    assert first == again


def test_monthly_runs_resume_after_a_stop(spark, tmp_path):
    from workledger.plans import ingest
    from workledger.sources.tables import load_tables

    source = data_dir("sf0.001")
    state = str(tmp_path / "state")
    log = load_tables(spark, source, ["commands"])["commands"]
    from pyspark.sql import functions as F

    # Stop after the first three months, then resume with the whole log.
    ingest.replay_month_by_month(spark, source, log.where(F.col("ts") < F.lit("2025-10-01").cast("timestamp_ntz")), state)
    resumed = ingest.replay_month_by_month(spark, source, log, state)
    whole = ingest.replay_month_by_month(spark, source, log, str(tmp_path / "fresh"))
    assert rows_of(resumed) == rows_of(whole)


def test_written_day_entries_are_laid_out_by_date(spark, tmp_path):
    target = str(tmp_path / "copy")
    jobs.write_tables(spark, data_dir("sf0.001"), target)
    assert any(p.name.startswith("date=") for p in (tmp_path / "copy" / "day_entries.parquet").iterdir())
    with pytest.raises(ValueError):
        from workledger.sources.sinks import write_tables

        write_tables({}, data_dir("sf0.001"), source=data_dir("sf0.001"))
