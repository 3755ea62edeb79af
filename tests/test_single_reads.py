"""The command log is long, so the jobs that apply it read each command once."""

from tests.conftest import data_dir
from workledger.plans import ingest
from workledger.sources.tables import load_tables
from workledger.streaming.tracker import StreamTracker


def _counted(commands):
    """The commands, and a counter of the rows that are read of them."""
    read = commands.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return commands.mapInArrow(count, commands.schema), read


def test_ingest_reads_the_log_once(spark, tmp_path):
    commands = load_tables(spark, data_dir("sf0.001"), ["commands"])["commands"]
    log, read = _counted(commands)
    assert ingest.ingest_command_log(spark, data_dir("sf0.001"), log, str(tmp_path)).count() > 0
    assert read.value == commands.count()


def test_a_stream_batch_is_read_once(spark, tmp_path):
    db = load_tables(spark, data_dir("sf0.001"), ["commands", "tasks"])
    batch, read = _counted(db["commands"])
    tracker = StreamTracker(spark, db["tasks"], str(tmp_path))
    tracker.process(batch, 0)
    assert tracker.entries().count() > 0
    assert read.value == db["commands"].count()
