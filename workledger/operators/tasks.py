"""Task search and task-name resolution for the command log.

A command names its task by text.  A name *matches* a stored task when
both, lower-cased by Unicode rules, are equal (spaces, accents and
punctuation count; a NULL task name never matches).  Resolution is done
once per distinct lower-cased name and joined back to the commands, so a
name used by millions of commands costs one lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from workledger.functions.columns import ascii_lower, contains_pattern, name_key
from workledger.operators.ids import assign_ids, max_id
from workledger.schema import TASK_NAME_LIMIT
from workledger.session import checkpoint_root, materialize

Db = dict[str, DataFrame]

START, STOP = "start", "stop"

FOUND, CREATED, REJECTED = "found", "created", "rejected"
AMBIGUOUS, TOO_LONG = "ambiguous", "too_long"


def search_tasks(db: Db, term: str, ignore_case: bool = False) -> DataFrame:
    """Tasks with a project whose name contains ``term``.

    By default only A-Z of the term are lower-cased and the comparison is
    case-sensitive, so ``Review`` finds ``code review`` but not
    ``Review menu``.  ``ignore_case`` compares both sides in lower case.
    ``%`` and ``_`` in the term are wildcards; a backslash escapes.
    """
    name = F.col("name")
    if ignore_case:
        hit = name.ilike(contains_pattern(term))
    else:
        hit = name.like(contains_pattern(ascii_lower(term)))
    tasks = db["tasks"].where(name.isNotNull() & hit).select("project_id", F.col("name").alias("task_name"))
    projects = db["projects"].select(F.col("id").alias("project_id"), F.col("name").alias("project_name"))
    return tasks.join(projects, "project_id").select("project_name", "task_name")


def distinct_commands(commands: DataFrame) -> DataFrame:
    """One row per command: repeated deliveries are identical copies, so whole rows are compared, by hashing.

    Filter rows and columns first; nothing is pushed below this step.  Hardly
    any row is a copy, so rows are dealt out by ``seq`` before they are
    compared: a task then holds its share of the log, not all of a large file.
    """
    return commands.repartition("seq").distinct()


def is_valid_action() -> Column:
    return F.col("action").isin(START, STOP)


def accepted_commands(commands: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct commands whose action is exactly ``start`` or ``stop`` and whose time is known.

    Without ``copies`` the commands are known to be distinct and are not compared again.
    """
    accepted = commands.where(is_valid_action() & F.col("ts").isNotNull())
    return distinct_commands(accepted) if copies else accepted


def has_name() -> Column:
    return F.col("task_name").isNotNull() & (F.col("task_name") != "")


def task_name_index(tasks: DataFrame) -> DataFrame:
    """Per lower-cased stored name: how many task rows carry it, and the id when one does."""
    return (
        tasks.where(F.col("name").isNotNull())
        .groupBy(name_key("name").alias("_key"))
        .agg(F.count(F.lit(1)).alias("_matches"), F.max("id").alias("_stored_id"))
    )


def resolve_task_ids(db: Db) -> DataFrame:
    """Each named command looked up among the stored tasks.

    One row per ``seq`` with a non-empty name, whatever its action or time:
    ``matches`` counts matching task rows and ``task_id`` is the match when
    there is exactly one, else 0.
    """
    named = distinct_commands(db["commands"].where(has_name()).select("seq", "task_name"))
    index = task_name_index(db["tasks"])
    joined = named.withColumn("_key", name_key("task_name")).join(index, "_key", "left")
    matches = F.coalesce(F.col("_matches"), F.lit(0)).cast("long")
    return joined.select(
        "seq",
        "task_name",
        matches.alias("matches"),
        F.when(matches == 1, F.col("_stored_id")).otherwise(F.lit(0)).cast("long").alias("task_id"),
    )


def name_resolution(db: Db, starts: DataFrame, base_id: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Resolve the names of accepted starts, per lower-cased name.

    ``starts`` are accepted start commands; repeated deliveries of a
    command may be present, as they change no per-name minimum.  Returns
    ``(per_name, created)``:

    * ``per_name``: one row per lower-cased name given by a start, with
      ``_matches`` (stored rows), ``_stored_id``, and for a new name the
      first start able to create it (``_creator_ts``, ``_creator_seq``)
      and the id given to the created task (``_created_id``);
    * ``created``: the appended tasks, ids above the stored maximum in
      the order of their creating starts, spelled as that start gives it.

    A new name is created by its first start, in ``(ts, seq)`` order, that
    is at most the name-length limit; earlier starts with that name fail,
    later ones find the created task.  Created ids start above
    ``base_id`` (default: the greatest stored task id).
    """
    checkpoint_root(starts.sparkSession)
    # Dealt out evenly, as the first start of each name is found by sorting what a task holds.
    named = starts.where(has_name()).select("ts", "seq", "task_name").repartition("seq").withColumn("_key", name_key("task_name"))
    fits = F.length("task_name") <= TASK_NAME_LIMIT
    first_fit = F.min(F.when(fits, F.struct("ts", "seq", "task_name")))
    per_key = named.groupBy("_key").agg(first_fit.alias("_first"))
    # One row per distinct name; read again for the ids of created tasks.
    per_name = materialize(per_key.join(task_name_index(db["tasks"]), "_key", "left"), "names")
    creators = per_name.where(F.col("_matches").isNull() & F.col("_first").isNotNull()).select(
        "_key",
        F.col("_first.ts").alias("ts"),
        F.col("_first.seq").alias("seq"),
        F.col("_first.task_name").alias("task_name"),
    )
    base = max_id(db["tasks"]) if base_id is None else base_id
    numbered = assign_ids(creators, ["ts", "seq"], base, id_col="_created_id")
    # Written once: read for the lookup and the created tasks.
    per_name = materialize(
        per_name.join(numbered.select("_key", "_created_id"), "_key", "left")
        .select(
            "_key",
            "_matches",
            "_stored_id",
            F.col("_first.ts").alias("_creator_ts"),
            F.col("_first.seq").alias("_creator_seq"),
            F.col("_first.task_name").alias("_creator_name"),
            "_created_id",
        ),
        "resolved-names",
    )
    created = per_name.where(F.col("_created_id").isNotNull()).select(
        F.col("_created_id").alias("id"),
        F.lit(None).cast("long").alias("project_id"),
        F.col("_creator_name").alias("name"),
        F.lit(None).cast("string").alias("link"),
        F.lit(None).cast("long").alias("task_type_id"),
    )
    return per_name, created


def with_outcome(commands: DataFrame, per_name: DataFrame) -> DataFrame:
    """Add ``outcome``, ``reason`` and ``task_id`` to commands from the per-name resolution.

    Starts without a name and all stops are ``found`` with a NULL task.
    Spark knows the bytes of the written per-name table and broadcasts it
    only if they are few.  In a shuffle join, commands without a name carry a NULL name key salted
    with their ``seq``, so they spread over all partitions instead of
    gathering under one NULL key, and still match nothing.
    """
    is_named_start = ((F.col("action") == START) & has_name()).cast("boolean")
    named = F.coalesce(is_named_start, F.lit(False))
    keyed = commands.withColumns(
        {
            "_key": F.when(named, name_key("task_name")),
            "_salt": F.when(named, F.lit(0)).otherwise(F.col("seq")).cast("long"),
        }
    )
    lookup = per_name.drop("_creator_name").withColumn("_salt", F.lit(0).cast("long"))
    joined = keyed.join(lookup, ["_key", "_salt"], "left")
    before_creator = (F.col("ts") < F.col("_creator_ts")) | (
        (F.col("ts") == F.col("_creator_ts")) & (F.col("seq") < F.col("_creator_seq"))
    )
    is_creator = (F.col("ts") == F.col("_creator_ts")) & (F.col("seq") == F.col("_creator_seq"))
    reason = (
        F.when(~named, F.lit(None))
        .when(F.col("_matches") >= 2, F.lit(AMBIGUOUS))
        .when(F.col("_matches") == 1, F.lit(None))
        .when(F.col("_created_id").isNull() | before_creator, F.lit(TOO_LONG))
    )
    outcome = (
        F.when(reason.isNotNull(), F.lit(REJECTED))
        .when(named & F.col("_matches").isNull() & is_creator, F.lit(CREATED))
        .otherwise(F.lit(FOUND))
    )
    task_id = (
        F.when(~named | reason.isNotNull(), F.lit(None))
        .when(F.col("_matches") == 1, F.col("_stored_id"))
        .otherwise(F.col("_created_id"))
    )
    return joined.withColumns(
        {"outcome": outcome, "reason": reason.cast("string"), "task_id": task_id.cast("long")}
    ).drop("_key", "_salt", "_matches", "_stored_id", "_creator_ts", "_creator_seq", "_created_id")


def accepted_starts(commands: DataFrame) -> DataFrame:
    return accepted_commands(commands).where(F.col("action") == START)


def timed_starts(commands: DataFrame) -> DataFrame:
    """Start commands with a time, repeated deliveries included (enough for name resolution)."""
    return commands.where((F.col("action") == START) & F.col("ts").isNotNull())


def find_or_create_tasks(db: Db) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Resolve every accepted start's name to one task, creating unknown names once.

    Returns ``(tasks, resolved, created)``: the task table with the created
    tasks appended; one row per named start (``seq, task_name, outcome,
    task_id``, outcome ``found``, ``created`` or ``rejected``); and the
    created tasks alone.
    """
    per_name, created = name_resolution(db, timed_starts(db["commands"]))
    starts = accepted_starts(db["commands"])
    resolved = with_outcome(starts.where(has_name()), per_name).select("seq", "task_name", "outcome", "task_id")
    tasks = db["tasks"].unionByName(created)
    return tasks, resolved, created


def create_tasks(db: Db) -> DataFrame:
    """Bare tasks for accepted named starts whose names match no stored task.

    Every such start gives its own task, spelled as given, even when
    several give the same name; names over the limit give none.  Ids follow
    ``seq`` order above the stored maximum.  Only the new rows are returned.
    """
    starts = accepted_starts(db["commands"]).where(has_name())
    index = task_name_index(db["tasks"])
    new = (
        starts.withColumn("_key", name_key("task_name"))
        .join(index, "_key", "left_anti")
        .where(F.length("task_name") <= TASK_NAME_LIMIT)
        .select("seq", "task_name")
    )
    numbered = assign_ids(new, ["seq"], max_id(db["tasks"]))
    return numbered.select(
        "id",
        F.lit(None).cast("long").alias("project_id"),
        F.col("task_name").alias("name"),
        F.lit(None).cast("string").alias("link"),
        F.lit(None).cast("long").alias("task_type_id"),
    )
