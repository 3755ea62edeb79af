"""Random small command logs: the Spark replay equals the sequential model."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.tracker_model import replay as model_replay
from workledger.operators import tracking
from workledger.schema import DAY_ENTRY_COLUMNS
from workledger.sources.tables import apply_defaults

# Made-up task names: case variants, a name stored twice, and one over the limit.
NAMES = [None, "", "  ", "Review", "review", "REVIEW", "Deploy", "deploy ", "Nový úkol", "x" * 256, "Stand-up"]
STORED_TASKS = [(1, 1, "Review"), (2, 1, "Stand-up"), (3, 2, "stand-up"), (4, None, "Deploy")]
ACTIONS = ["start", "start", "start", "stop", "Stop", " start", None]
BASE = dt.datetime(2025, 7, 1, 8, 0)

command = st.tuples(
    st.integers(1, 30),                                 # seq (repeats are redeliveries)
    st.one_of(st.none(), st.integers(0, 3 * 24 * 60)),  # minutes after BASE, or no time
    st.sampled_from(ACTIONS),
    st.sampled_from(NAMES),
    st.integers(1, 3),                                  # worker
)


def _rows(raw):
    first = {}
    for seq, minutes, action, name, worker in raw:
        first.setdefault(seq, (seq, None if minutes is None else BASE + dt.timedelta(minutes=minutes), action, name, worker))
    # A repeated seq is an identical copy of the first delivery.
    return [first[seq] for seq, *_ in raw]


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(log=st.lists(command, min_size=1, max_size=25), by_worker=st.booleans())
def test_random_logs_match_the_model(spark, log, by_worker):
    rows = _rows(log)
    commands = apply_defaults(
        spark.createDataFrame(rows, "seq long, ts timestamp_ntz, action string, task_name string, worker_id long"),
        "commands",
    )
    tasks = apply_defaults(spark.createDataFrame(STORED_TASKS, "id long, project_id long, name string"), "tasks")
    stored = [(10, 1, dt.date(2025, 6, 30), 3600, None, 1), (11, 2, dt.date(2025, 6, 30), 7200, 9000, 2)]
    entries = apply_defaults(
        spark.createDataFrame(stored, "id long, task_id long, date date, start int, stop int, worker_id long"),
        "day_entries",
    )
    by = ("worker_id",) if by_worker else ()
    out = tracking.replay_commands({"commands": commands, "tasks": tasks, "day_entries": entries}, by=by, buckets=3)
    got = sorted(tuple(r) for r in out["day_entries"].select(*DAY_ENTRY_COLUMNS).collect())
    _, want, rejected = model_replay(
        [r.asDict() for r in tasks.collect()],
        [r.asDict() for r in entries.collect()],
        [r.asDict() for r in commands.collect()],
        by_worker=by_worker,
    )
    assert got == sorted(tuple(e[c] for c in DAY_ENTRY_COLUMNS) for e in want)
    assert {r.seq: r.reason for r in out["rejected"].collect()} == rejected
