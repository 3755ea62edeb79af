"""A single worker issuing every command: results stay exact and the work stays spread."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.tracker_model import replay as model_replay
from workledger.operators import tracking
from workledger.operators.ids import BUCKET, time_key, with_buckets
from workledger.schema import DAY_ENTRY_COLUMNS
from workledger.sources.tables import load_tables


def _hot_worker_db(spark):
    db = load_tables(spark, data_dir("sf0.001"), ["commands", "tasks", "day_entries"])
    # Every command is reassigned to worker 1, the extreme of a hot timeline.
    return {**db, "commands": db["commands"].withColumn("worker_id", F.lit(1).cast("long"))}


def test_hot_worker_is_split_into_balanced_buckets(spark):
    db = _hot_worker_db(spark)
    applied = db["commands"].where(F.col("ts").isNotNull())
    sizes = [r["count"] for r in with_buckets(applied, time_key("ts"), buckets=8).groupBy(BUCKET).count().collect()]
    assert len(sizes) == 8
    assert max(sizes) <= 2 * (sum(sizes) / len(sizes))


def test_hot_worker_replay_equals_model(spark):
    db = _hot_worker_db(spark)
    out = tracking.replay_commands(db, by=("worker_id",), buckets=8)
    _, want, _ = model_replay(
        [r.asDict() for r in db["tasks"].collect()],
        [r.asDict() for r in db["day_entries"].collect()],
        [r.asDict() for r in db["commands"].collect()],
        by_worker=True,
    )

    def key(r):
        return tuple((v is None, str(v)) for v in r)

    got = sorted((tuple(r) for r in out["day_entries"].select(*DAY_ENTRY_COLUMNS).collect()), key=key)
    assert got == sorted((tuple(e[c] for c in DAY_ENTRY_COLUMNS) for e in want), key=key)
