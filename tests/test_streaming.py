"""The streaming tracker equals the sequential model over the not-late commands,
however the log is cut into files and across a restart."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.conftest import data_dir
from tests.tracker_model import late_seqs
from tests.tracker_model import replay as model_replay
from workledger.sources.tables import load_tables
from workledger.streaming.tracker import StreamTracker, command_stream, track, with_max_before

HOUR = dt.timedelta(hours=1)
ARROW_COMMANDS = pa.schema(
    [
        ("seq", pa.int64()),
        ("ts", pa.timestamp("us")),
        ("action", pa.string()),
        ("task_name", pa.string()),
        ("worker_id", pa.int64()),
    ]
)


def deliver(rows: list[dict], landing, parts: int, first: int = 0):
    """Write rows (in seq order) as ``parts`` files with increasing modification times."""
    os.makedirs(landing, exist_ok=True)
    rows = sorted(rows, key=lambda r: r["seq"])
    size = max(1, -(-len(rows) // parts))
    chunks = [rows[i : i + size] for i in range(0, len(rows), size)]
    for i, chunk in enumerate(chunks):
        path = os.path.join(landing, f"commands-{first + i:05d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=ARROW_COMMANDS), path)
        stamp = 1_700_000_000 + first + i
        os.utime(path, (stamp, stamp))
    return len(chunks)


def expected(tasks: list[dict], commands: list[dict], delay=HOUR):
    late = late_seqs(commands, delay)
    kept = [c for c in commands if c["seq"] not in late]
    _, entries, rejected = model_replay(tasks, [], kept, by_worker=True)
    dropped = {s: "late" for s in late}
    dropped.update({s: r for s, r in rejected.items() if s not in late})
    return entries, dropped


def _entry_rows(dicts):
    cols = ["worker_id", "seq", "task_name", "date", "start", "stop"]
    return sorted(tuple(d[c] for c in cols) for d in dicts)


def run(spark, tracker, landing, checkpoint, finish):
    track(command_stream(spark, str(landing)), tracker, str(checkpoint), finish=finish)


def test_golden_log_with_disorder(spark, tmp_path):
    # Made-up tasks and commands for the test.
    t = dt.datetime
    tasks = [
        {"id": 1, "project_id": 1, "name": "fix login", "link": None, "task_type_id": None},
        {"id": 2, "project_id": 1, "name": "Fix Menu", "link": None, "task_type_id": None},
        {"id": 3, "project_id": 2, "name": "review", "link": None, "task_type_id": None},
        {"id": 4, "project_id": 3, "name": "Review", "link": None, "task_type_id": None},
    ]
    commands = [
        {"seq": 1, "ts": t(2024, 2, 1, 16, 0), "action": "start", "task_name": "FIX LOGIN", "worker_id": 1},
        {"seq": 2, "ts": t(2024, 2, 1, 16, 30), "action": "start", "task_name": "review", "worker_id": 1},
        # Commands 3 and 4 arrive swapped: the later call has the smaller seq.
        {"seq": 3, "ts": t(2024, 2, 1, 17, 15), "action": "start", "task_name": "user's docs", "worker_id": 1},
        {"seq": 4, "ts": t(2024, 2, 1, 17, 0), "action": "start", "task_name": "User's Docs", "worker_id": 1},
        {"seq": 5, "ts": t(2024, 2, 1, 17, 30), "action": "stop", "task_name": None, "worker_id": 1},
        {"seq": 6, "ts": t(2024, 2, 1, 17, 45), "action": "stop", "task_name": None, "worker_id": 1},
        {"seq": 7, "ts": t(2024, 2, 1, 18, 0), "action": "start", "task_name": "", "worker_id": 1},
        {"seq": 8, "ts": t(2024, 2, 2, 1, 0), "action": "stop", "task_name": None, "worker_id": 1},
        {"seq": 9, "ts": t(2024, 2, 1, 14, 0), "action": "start", "task_name": "fix login", "worker_id": 2},
        {"seq": 10, "ts": t(2024, 3, 1, 0, 0), "action": "stop", "task_name": None, "worker_id": 2},
    ]
    task_df = spark.createDataFrame(tasks, "id long, project_id long, name string, link string, task_type_id long")
    landing = tmp_path / "landing"
    deliver(commands, landing, parts=4)
    tracker = StreamTracker(spark, task_df, str(tmp_path / "state"), delay=HOUR)
    run(spark, tracker, landing, tmp_path / "chk", finish=False)
    want_entries, want_dropped = expected(tasks, commands)
    got = [r.asDict() for r in tracker.entries().collect()]
    assert _entry_rows(got) == _entry_rows(want_entries)
    assert {r.seq: r.reason for r in tracker.dropped().collect()} == want_dropped == {2: "ambiguous", 9: "late"}
    created = [(r.id, r.name) for r in tracker.created_tasks().collect()]
    assert created == [(5, "User's Docs")]


@pytest.fixture(scope="module")
def stored_log(spark):
    db = load_tables(spark, data_dir("sf0.001"), ["commands", "tasks"])
    return db, [r.asDict() for r in db["commands"].collect()], [r.asDict() for r in db["tasks"].collect()]


def test_stream_with_restart_equals_model(spark, tmp_path, stored_log):
    db, commands, tasks = stored_log
    by_seq = sorted(commands, key=lambda r: r["seq"])
    cut = len(by_seq) // 2
    landing, state, chk = tmp_path / "landing", tmp_path / "state", tmp_path / "chk"
    first = deliver(by_seq[:cut], landing, parts=3)
    run(spark, StreamTracker(spark, db["tasks"], str(state)), landing, chk, finish=False)
    # A new process picks up the same state and checkpoint after more files arrived.
    deliver(by_seq[cut:], landing, parts=3, first=first)
    tracker = StreamTracker(spark, db["tasks"], str(state))
    run(spark, tracker, landing, chk, finish=True)

    want_entries, want_dropped = expected(tasks, commands)
    got = [r.asDict() for r in tracker.entries().collect()]
    assert _entry_rows(got) == _entry_rows(want_entries)
    assert {r.seq: r.reason for r in tracker.dropped().collect()} == want_dropped

    running = {r.worker_id: (r.seq, r.task_name, r.since) for r in tracker.running().collect()}
    last_open = {}
    for e in want_entries:
        if e["stop"] is None:
            last_open[e["worker_id"]] = (e["seq"], e["task_name"])
    assert {w: v[:2] for w, v in running.items()} == last_open

    totals = {}
    for e in want_entries:
        if e["stop"] is not None:
            key = (e["worker_id"], e["date"])
            total, n = totals.get(key, (0, 0))
            totals[key] = (total + e["stop"] - e["start"], n + 1)
    got_totals = {(r.worker_id, r.date): (r.total, r.entries) for r in tracker.day_totals().collect()}
    assert got_totals == totals


def _made_up_commands(*rows):
    return [
        {"seq": seq, "ts": dt.datetime(2024, 5, 6, hour, minute), "action": action, "task_name": None, "worker_id": 1}
        for seq, hour, minute, action in rows
    ]


def _outcome_after_each_delivery(spark, tmp_path, *deliveries):
    """Tracker over made-up files, restarted and told that the input has ended after each of them."""
    tasks = spark.createDataFrame([], "id long, project_id long, name string, link string, task_type_id long")
    for i, rows in enumerate(deliveries):
        if rows:
            deliver(rows, tmp_path / "landing", parts=1, first=i)
        tracker = StreamTracker(spark, tasks, str(tmp_path / "state"))
        run(spark, tracker, tmp_path / "landing", tmp_path / "chk", finish=True)
    got = [r.asDict() for r in tracker.entries().collect()]
    return _entry_rows(got), {r.seq: r.reason for r in tracker.dropped().collect()}, tracker


def test_idle_restart_between_files_loses_nothing(spark, tmp_path):
    first = _made_up_commands((1, 8, 0, "start"), (2, 9, 0, "start"))
    second = _made_up_commands((3, 12, 0, "stop"))
    entries, dropped, tracker = _outcome_after_each_delivery(spark, tmp_path, first, None, second)
    want, _ = expected([], first + second)
    assert (entries, dropped) == (_entry_rows(want), {})
    assert [(r.total, r.entries) for r in tracker.day_totals().collect()] == [(4 * 3600, 2)]


def test_smaller_seq_in_a_later_file_is_applied_or_recorded(spark, tmp_path):
    first = _made_up_commands((5, 8, 0, "start"), (9, 10, 0, "stop"))
    # Seq 6 is in time, 7 is late, and 5 is delivered again.
    second = _made_up_commands((6, 9, 30, "start"), (7, 8, 30, "start")) + first[:1]
    entries, dropped, _ = _outcome_after_each_delivery(spark, tmp_path, first, second)
    want, _ = expected([], first + second[:1])
    assert (entries, dropped) == (_entry_rows(want), {7: "late"})


def test_forgotten_entries_are_reported_once_before_their_stop(spark, tmp_path):
    tasks = spark.createDataFrame([], "id long, project_id long, name string, link string, task_type_id long")

    def reports_after(part, *rows):
        # Made-up commands: seq, day, hour, action, worker.
        rows = [{"seq": s, "ts": dt.datetime(2024, 5, d, h), "action": a, "task_name": "", "worker_id": w} for s, d, h, a, w in rows]
        deliver(rows, tmp_path / "landing", parts=1, first=part)
        tracker = StreamTracker(spark, tasks, str(tmp_path / "state"), limit=dt.timedelta(hours=12))
        run(spark, tracker, tmp_path / "landing", tmp_path / "chk", finish=True)
        return sorted((r.worker_id, r.seq, r.task_name, r.started.day) for r in tracker.forgotten().collect())

    # Worker 1 is still running after 13 hours, but a stop may yet arrive.
    assert reports_after(0, (1, 6, 8, "start", 1), (2, 6, 21, "start", 2)) == []
    first = [(1, 1, None, 6)]
    assert reports_after(1, (3, 6, 22, "stop", 2)) == first
    # The stop of worker 1 repeats no report; worker 3 is stopped after 12 hours exactly, worker 4 an hour later.
    late_stops = [(4, 7, 8, "stop", 1), (5, 7, 8, "start", 3), (6, 7, 8, "start", 4), (7, 7, 20, "stop", 3), (8, 7, 21, "stop", 4), (9, 9, 0, "stop", 2)]
    assert reports_after(2, *late_stops) == first + [(4, 6, None, 7)]


def test_a_batch_takes_all_new_files_without_a_number(spark, tmp_path):
    log = spark.range(9).selectExpr("id AS seq", "timestamp_ntz'2025-07-01 08:00:00' AS ts", "'stop' AS action", "'' AS task_name", "1L AS worker_id")
    batches = []
    for _ in range(2):
        log.repartition(3).write.mode("append").parquet(f"{tmp_path}/landing")
        writer = command_stream(spark, f"{tmp_path}/landing", files_per_batch=None).writeStream
        writer = writer.foreachBatch(lambda rows, _: batches.append(rows.count())).option("checkpointLocation", f"{tmp_path}/checkpoint")
        writer.trigger(availableNow=True).start().awaitTermination()
    assert batches == [9, 9]


def test_greatest_value_before_each_distinct_row_takes_one_shuffle_of_the_rows(spark, capsys):
    rows = [(1, 10), (1, 10), (2, 5), (3, 12), (4, 7), (4, 7)]
    found = with_max_before(spark.createDataFrame(rows, "seq long, v long"), "seq", "v", "before", buckets=2)
    found.explain()
    # One for the rows, and three for the table with a row for each bucket.
    assert capsys.readouterr().out.count("Exchange") == 4
    assert sorted((r.seq, r.v, r.before or 0) for r in found.collect()) == [(1, 10, 0), (2, 5, 10), (3, 12, 10), (4, 7, 12)]
