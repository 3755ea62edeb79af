"""The set-based tracker equals a sequential model of the tracking tool."""

import datetime as dt

import pytest

from tests.conftest import data_dir, rows_of
from tests.tracker_model import replay as model_replay
from workledger.operators import tasks, tracking
from workledger.plans import ingest
from workledger.schema import DAY_ENTRY_COLUMNS, TASK_COLUMNS
from workledger.sources.tables import apply_defaults, load_tables


def _dicts(df):
    return [r.asDict() for r in df.collect()]


def _as_rows(dicts, columns):
    return sorted(
        (tuple(d[c] for c in columns) for d in dicts),
        key=lambda r: tuple((v is None, str(v)) for v in r),
    )


def _spark_rows(df, columns):
    return _as_rows(_dicts(df.select(*columns)), columns)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def stored(request, spark):
    return load_tables(spark, data_dir(request.param), ["commands", "tasks", "day_entries"])


@pytest.mark.parametrize("by", [(), ("worker_id",)])
def test_replay_equals_sequential_model(stored, by):
    out = tracking.replay_commands(stored, by=by, buckets=4)
    want_tasks, want_entries, want_rejected = model_replay(
        _dicts(stored["tasks"]), _dicts(stored["day_entries"]), _dicts(stored["commands"]), by_worker=bool(by)
    )
    assert _spark_rows(out["day_entries"], DAY_ENTRY_COLUMNS) == _as_rows(want_entries, DAY_ENTRY_COLUMNS)
    assert _spark_rows(out["tasks"], TASK_COLUMNS) == _as_rows(want_tasks, TASK_COLUMNS)
    got_rejected = {r.seq: r.reason for r in out["rejected"].collect()}
    assert got_rejected == want_rejected


def test_created_tasks_and_outcomes_follow_model(stored):
    all_tasks, resolved, created = tasks.find_or_create_tasks(stored)
    want_tasks, _, want_rejected = model_replay(
        _dicts(stored["tasks"]), _dicts(stored["day_entries"]), _dicts(stored["commands"]), by_worker=True
    )
    stored_ids = {t["id"] for t in _dicts(stored["tasks"])}
    want_created = [t for t in want_tasks if t["id"] not in stored_ids]
    assert _spark_rows(created, TASK_COLUMNS) == _as_rows(want_created, TASK_COLUMNS)
    rejected = {r.seq for r in resolved.where("outcome = 'rejected'").collect()}
    assert rejected == {s for s, why in want_rejected.items() if why in ("ambiguous", "too_long")}


def _golden_db(spark):
    # Made-up parties, projects, tasks, entries and commands for the test.
    parties = spark.createDataFrame(
        [(1, "Me Ltd", True), (2, "Acme", False), (3, "Globex", None), (4, "Me Two", True)],
        "id long, name string, me boolean",
    )
    projects = spark.createDataFrame(
        [(1, 2, "Web"), (2, 2, "App"), (3, 3, "Audit"), (4, None, "Hobby")],
        "id long, trade_subject_id long, name string",
    )
    task_rows = spark.createDataFrame(
        [(1, 1, "fix login"), (2, 1, "Fix Menu"), (3, 2, "review"), (4, 3, "Review"), (5, None, "fix orphan"),
         (6, 4, "fix bike")],
        "id long, project_id long, name string",
    )
    h = 3600
    d = dt.date
    entries = spark.createDataFrame(
        [
            (1, 1, d(2023, 12, 31), 9 * h, 10 * h),
            (2, 1, d(2024, 1, 15), 9 * h, 10 * h + 1800),
            (3, 1, d(2024, 1, 15), 11 * h, 11 * h + 1800),
            (4, 3, d(2024, 1, 15), 23 * h, 1 * h),
            (5, 4, d(2024, 2, 1), 8 * h, 12 * h),
            (6, 2, None, 10 * h, 10 * h + 900),
            (7, 5, d(2024, 2, 1), 12 * h, 13 * h),
            (8, 6, d(2024, 2, 1), 13 * h, 14 * h),
            (9, 2, d(2024, 2, 1), 14 * h, None),
            (10, None, d(2024, 2, 1), 15 * h, None),
        ],
        "id long, task_id long, date date, start int, stop int",
    )
    t = dt.datetime
    commands = spark.createDataFrame(
        [
            (1, t(2024, 2, 1, 16, 0), "start", "FIX LOGIN", 1),
            (2, t(2024, 2, 1, 16, 30), "start", "review", 1),
            (3, t(2024, 2, 1, 17, 0), "start", "User's Docs", 1),
            (4, t(2024, 2, 1, 17, 15), "start", "user's docs", 1),
            (5, t(2024, 2, 1, 17, 30), "stop", None, 1),
            (6, t(2024, 2, 1, 17, 45), "stop", None, 1),
            (7, t(2024, 2, 1, 18, 0), "start", "", 1),
            (8, t(2024, 2, 2, 1, 0), "stop", None, 1),
        ],
        "seq long, ts timestamp_ntz, action string, task_name string, worker_id long",
    )
    return {
        "trade_subjects": apply_defaults(parties, "trade_subjects"),
        "projects": apply_defaults(projects, "projects"),
        "tasks": apply_defaults(task_rows, "tasks"),
        "day_entries": apply_defaults(entries, "day_entries"),
        "commands": apply_defaults(commands, "commands"),
    }


def test_golden_command_log(spark):
    out = tracking.replay_commands(_golden_db(spark))
    rows = {r.id: r for r in out["day_entries"].collect()}
    h = 3600
    assert rows[9].stop == 16 * h and rows[10].stop == 16 * h
    assert (rows[11].task_id, rows[11].start, rows[11].stop) == (1, 16 * h, 17 * h)
    assert (rows[12].task_id, rows[13].task_id) == (7, 7)
    assert rows[13].stop == 17 * h + 1800
    assert rows[14].task_id is None and rows[14].date == dt.date(2024, 2, 1) and rows[14].stop == 1 * h
    assert len(rows) == 14
    assert {r.seq: r.reason for r in out["rejected"].collect()} == {2: "ambiguous"}
    created = out["tasks"].where("id = 7").collect()
    assert [(r.name, r.project_id) for r in created] == [("User's Docs", None)]


def test_stop_is_idempotent(spark):
    db = _golden_db(spark)
    once = tracking.stop_entries(db)
    twice = tracking.stop_entries({**db, "day_entries": once})
    assert rows_of(once) == rows_of(twice)
    assert {r.id: r.stop for r in once.collect()}[9] == 17 * 3600 + 1800


def test_replay_in_two_parts_equals_whole(stored):
    cut = dt.datetime(2025, 10, 1)
    from pyspark.sql import functions as F

    early = stored["commands"].where(F.col("ts") < F.lit(cut))
    late = stored["commands"].where(F.col("ts") >= F.lit(cut))
    first = tracking.replay_commands({**stored, "commands": early}, by=("worker_id",), buckets=3)
    second = tracking.replay_commands(
        {"tasks": first["tasks"], "day_entries": first["day_entries"], "commands": late}, by=("worker_id",), buckets=3
    )
    timed = stored["commands"].where(F.col("ts").isNotNull())
    whole = tracking.replay_commands({**stored, "commands": timed}, by=("worker_id",), buckets=5)
    assert rows_of(second["day_entries"]) == rows_of(whole["day_entries"])


def test_monthly_replay_records_commands_without_a_time(spark, tmp_path):
    # Made-up commands over two months, one of them without a time.
    times = [dt.datetime(2024, 5, 6, 8), None, dt.datetime(2024, 6, 3, 9)]
    rows = [(seq, ts, "start", None, 1) for seq, ts in enumerate(times, 1)]
    log = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, action string, task_name string, worker_id long")
    state = str(tmp_path / "state")
    entries = ingest.replay_month_by_month(spark, str(tmp_path / "none"), log, state)
    assert entries.count() == 2
    assert [(r.seq, r.reason) for r in ingest.rejected_at(spark, state, 2).collect()] == [(2, "no_time")]


def test_monthly_replay_returns_entries_running_over_a_month_end_once(spark, tmp_path):
    # Made-up commands: one entry is closed in the next month, one is never closed.
    times = [dt.datetime(2024, 5, 31, 23), dt.datetime(2024, 6, 1, 1), dt.datetime(2024, 7, 1, 9)]
    rows = [(seq, ts, "start", None, 1) for seq, ts in enumerate(times, 1)]
    log = spark.createDataFrame(rows, "seq long, ts timestamp_ntz, action string, task_name string, worker_id long")
    entries = ingest.replay_month_by_month(spark, str(tmp_path / "none"), log, str(tmp_path / "state"))
    assert sorted((r.id, r.start, r.stop or -1) for r in entries.collect()) == [(1, 82800, 3600), (2, 3600, 32400), (3, 32400, -1)]


def test_distinct_commands_are_not_compared_again(spark, capsys):
    log = spark.createDataFrame([(1, dt.datetime(2024, 5, 6), "start")], "seq long, ts timestamp_ntz, action string")
    tasks.accepted_commands(log, copies=False).explain()
    assert "Exchange" not in capsys.readouterr().out
