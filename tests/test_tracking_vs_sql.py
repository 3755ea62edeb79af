"""Task lookup and replay jobs equal their reference SQL on stored tables."""

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_over
from workledger.operators import tracking_sql as q
from workledger.plans import jobs

CASES = [
    (jobs.search_tasks, q.tasks_named_like("review")),
    (jobs.search_tasks_ignore_case, q.tasks_named_like_any_case("Review")),
    (jobs.resolve_task_ids, q.NAMES_RESOLVED_AMONG_STORED_TASKS),
    (jobs.create_tasks, q.TASK_PER_UNKNOWN_NAMED_START),
    (jobs.find_or_create_tasks, q.START_OUTCOMES),
    (jobs.replay_created_tasks, q.TASKS_CREATED_BY_REPLAY),
    (jobs.open_entries, q.ENTRIES_OPENED_BY_STARTS),
    (jobs.stop_entries, q.ENTRIES_STOPPED_AT_FIRST_STOP),
    (jobs.stop_entries_by_worker, q.ENTRIES_STOPPED_AT_WORKERS_FIRST_STOP),
    (jobs.replay_commands, q.ENTRIES_AFTER_REPLAY),
    (jobs.replay_commands_by_worker, q.ENTRIES_AFTER_REPLAY_PER_WORKER),
    (jobs.replay_rejected_commands, q.COMMANDS_NOT_APPLIED),
    (jobs.assign_ids, q.IDS_FOR_TIMED_STARTS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_tracking_matches_sql(spark, scale, job, sql):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck_over(source), sql)
