"""Physical plans: filters reach the scan, aggregation happens before the shuffle,
and the command log is shuffled once by time bucket for replay."""

import re

from tests.conftest import data_dir
from workledger.operators import tasks, time_reports, tracking
from workledger.plans import jobs
from workledger.sources.tables import load_tables


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def _time_tables(spark):
    return load_tables(spark, data_dir("sf0.001"), ["day_entries", "tasks", "projects", "trade_subjects"])


def test_month_filter_reaches_the_scan(spark, capsys):
    plan = _plan(time_reports.this_month(_time_tables(spark), "2025-06-30"), capsys)
    assert "GreaterThanOrEqual(date,2025-06-01)" in plan
    assert "LessThan(date,2025-07-01)" in plan


def test_day_filter_reaches_the_scan(spark, capsys):
    plan = _plan(time_reports.today_stuff(_time_tables(spark), "2025-06-30"), capsys)
    assert "EqualTo(date,2025-06-30)" in plan


def test_fact_table_is_aggregated_before_its_exchange(spark, capsys):
    plan = _plan(time_reports.month_time_reports(_time_tables(spark)), capsys)
    scan = plan.index("day_entries.parquet")
    assert "partial_sum" in plan
    assert "ReadSchema: struct<task_id:bigint,date:date,start:int,stop:int>" in plan[scan:]


def test_replay_shuffles_the_log_once_by_time_bucket(spark, capsys):
    db = load_tables(spark, data_dir("sf0.001"), ["commands", "tasks", "day_entries"])
    plan = _plan(tracking.replay_commands(db, by=("worker_id",))["day_entries"], capsys)
    assert len(re.findall(r"rangepartitioning\(_bucket", plan)) == 1
    assert "hashpartitioning(worker_id#" in plan


def test_log_is_deduplicated_by_hashing(spark, capsys):
    commands = load_tables(spark, data_dir("sf0.001"), ["commands"])["commands"]
    plan = _plan(tasks.accepted_commands(commands), capsys)
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert "In(action, [start,stop])" in plan


def test_tracking_jobs_write_their_outcome(spark, tmp_path):
    returned = jobs.replay_commands_by_worker(spark, data_dir("sf0.001"), str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "day_entries.parquet")).count() == returned.count() > 0
    assert spark.read.parquet(str(tmp_path / "tasks.parquet")).count() > 0


def test_commands_are_dealt_out_before_they_are_compared(spark, capsys):
    commands = load_tables(spark, data_dir("sf0.001"), ["commands"])["commands"]
    plan = _plan(tasks.accepted_commands(commands), capsys)
    tree = plan[: plan.index("(1)")] if "(1)" in plan else plan
    # The tree lists the last step first: all aggregation stands above the only exchange.
    assert tree.count("Exchange") == 1
    assert "HashAggregate" not in tree[tree.index("Exchange") :]


def _tree(df, capsys) -> str:
    plan = _plan(df, capsys)
    return plan[: plan.index("(1) ")] if "(1) " in plan else plan


def test_next_command_takes_one_pass_over_the_sorted_log(spark, capsys):
    commands = load_tables(spark, data_dir("sf0.001"), ["commands"])["commands"]
    tree = _tree(tracking.with_next_command(commands, ("worker_id",), buckets=4), capsys)
    # One window over the log, one over the table of first times; no join.
    assert tree.count("Window") == 2
    assert "Join" not in tree
