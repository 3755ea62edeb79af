"""Reference SQL for task lookup and command replay (DuckDB dialect), over the
stored ``commands``, ``tasks``, ``projects`` and ``day_entries`` tables.

The SQL states each rule directly: one row per ``seq``, names matched on
``lower()``, the next accepted command of a timeline found with ``lead``
over the whole timeline, and new ids from a global ``row_number``.
"""

_SOD = "CAST(hour({t}) * 3600 + minute({t}) * 60 + second({t}) AS INTEGER)"


def _sod(col: str) -> str:
    return _SOD.format(t=col)


_BASE = """
cmd AS (SELECT DISTINCT ON (seq) * FROM commands ORDER BY seq),
acc AS (SELECT * FROM cmd WHERE action IN ('start', 'stop') AND ts IS NOT NULL),
idx AS (SELECT lower(name) AS k, count(*) AS matches, max(id) AS stored_id
        FROM tasks WHERE name IS NOT NULL GROUP BY lower(name)),
named AS (SELECT *, lower(task_name) AS k FROM acc
          WHERE action = 'start' AND task_name IS NOT NULL AND task_name <> ''),
fits AS (SELECT n.k, n.ts, n.seq, n.task_name,
                row_number() OVER (PARTITION BY n.k ORDER BY n.ts, n.seq) AS rn
         FROM named n LEFT JOIN idx i ON i.k = n.k
         WHERE i.matches IS NULL AND length(n.task_name) <= 255),
created AS (SELECT k, ts AS cts, seq AS cseq, task_name,
                   (SELECT coalesce(max(id), 0) FROM tasks) + row_number() OVER (ORDER BY ts, seq) AS created_id
            FROM fits WHERE rn = 1),
outcome AS (
  SELECT n.seq, n.task_name,
         CASE WHEN i.matches >= 2 THEN 'ambiguous'
              WHEN i.matches = 1 THEN NULL
              WHEN c.created_id IS NULL OR n.ts < c.cts OR (n.ts = c.cts AND n.seq < c.cseq) THEN 'too_long'
         END AS reason,
         CASE WHEN i.matches = 1 THEN i.stored_id ELSE c.created_id END AS resolved_id,
         n.seq = c.cseq AS creates
  FROM named n LEFT JOIN idx i ON i.k = n.k LEFT JOIN created c ON c.k = n.k
),
applied AS (SELECT a.*, o.resolved_id AS task_id FROM acc a LEFT JOIN outcome o ON o.seq = a.seq
            WHERE o.reason IS NULL)
"""

NAMES_RESOLVED_AMONG_STORED_TASKS = f"""
WITH {_BASE}
SELECT c.seq, c.task_name, CAST(coalesce(i.matches, 0) AS BIGINT) AS matches,
       CAST(CASE WHEN i.matches = 1 THEN i.stored_id ELSE 0 END AS BIGINT) AS task_id
FROM cmd c LEFT JOIN idx i ON i.k = lower(c.task_name)
WHERE c.task_name IS NOT NULL AND c.task_name <> ''
"""

START_OUTCOMES = f"""
WITH {_BASE}
SELECT seq, task_name,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN creates THEN 'created' ELSE 'found' END AS outcome,
       CAST(CASE WHEN reason IS NULL THEN resolved_id END AS BIGINT) AS task_id
FROM outcome
"""

TASKS_CREATED_BY_REPLAY = f"""
WITH {_BASE}
SELECT CAST(created_id AS BIGINT) AS id, CAST(NULL AS BIGINT) AS project_id, task_name AS name,
       CAST(NULL AS VARCHAR) AS link, CAST(NULL AS BIGINT) AS task_type_id
FROM created
"""

TASK_PER_UNKNOWN_NAMED_START = f"""
WITH {_BASE}
SELECT CAST((SELECT coalesce(max(id), 0) FROM tasks) + row_number() OVER (ORDER BY n.seq) AS BIGINT) AS id,
       CAST(NULL AS BIGINT) AS project_id, n.task_name AS name,
       CAST(NULL AS VARCHAR) AS link, CAST(NULL AS BIGINT) AS task_type_id
FROM named n LEFT JOIN idx i ON i.k = n.k
WHERE i.matches IS NULL AND length(n.task_name) <= 255
"""

ENTRIES_OPENED_BY_STARTS = f"""
WITH {_BASE}
SELECT CAST((SELECT coalesce(max(id), 0) FROM day_entries) + row_number() OVER (ORDER BY ts, seq) AS BIGINT) AS id,
       CAST(task_id AS BIGINT) AS task_id, CAST(ts AS DATE) AS date, {_sod("ts")} AS start,
       CAST(NULL AS INTEGER) AS stop, false AS invoiced, worker_id
FROM applied WHERE action = 'start'
"""

IDS_FOR_TIMED_STARTS = """
WITH starts AS (SELECT DISTINCT seq, ts FROM commands WHERE action = 'start' AND ts IS NOT NULL)
SELECT seq, CAST((SELECT coalesce(max(id), 0) FROM day_entries) + row_number() OVER (ORDER BY ts, seq) AS BIGINT) AS id
FROM starts
"""


def _stopped(partition: str, join: str) -> str:
    return f"""
WITH first_stop AS (
  SELECT {partition} min(ts) AS ts FROM commands
  WHERE action = 'stop' AND ts IS NOT NULL {"GROUP BY worker_id" if partition else ""}
)
SELECT d.id, d.task_id, d.date, d.start,
       CASE WHEN d.stop IS NULL THEN {_sod("f.ts")} ELSE d.stop END AS stop,
       d.invoiced, d.worker_id
FROM day_entries d LEFT JOIN first_stop f ON {join}
"""


ENTRIES_STOPPED_AT_FIRST_STOP = _stopped("", "true")
ENTRIES_STOPPED_AT_WORKERS_FIRST_STOP = _stopped("worker_id,", "f.worker_id = d.worker_id")


def _replayed(per_worker: bool) -> str:
    part = "PARTITION BY worker_id" if per_worker else ""
    first_by = "worker_id," if per_worker else ""
    group = "GROUP BY worker_id" if per_worker else ""
    join = "f.worker_id = d.worker_id" if per_worker else "true"
    return f"""
WITH {_BASE},
nxt AS (SELECT *, lead(ts) OVER ({part} ORDER BY ts, seq) AS next_ts FROM applied),
first_cmd AS (SELECT {first_by} min(ts) AS ts FROM applied {group})
SELECT d.id, d.task_id, d.date, d.start,
       CASE WHEN d.stop IS NULL THEN {_sod("f.ts")} ELSE d.stop END AS stop, d.invoiced, d.worker_id
FROM day_entries d LEFT JOIN first_cmd f ON {join}
UNION ALL
SELECT CAST((SELECT coalesce(max(id), 0) FROM day_entries) + row_number() OVER (ORDER BY ts, seq) AS BIGINT),
       CAST(task_id AS BIGINT), CAST(ts AS DATE), {_sod("ts")}, {_sod("next_ts")}, false, worker_id
FROM nxt WHERE action = 'start'
"""


ENTRIES_AFTER_REPLAY = _replayed(per_worker=False)
ENTRIES_AFTER_REPLAY_PER_WORKER = _replayed(per_worker=True)

COMMANDS_NOT_APPLIED = f"""
WITH {_BASE}
SELECT seq, CASE WHEN action IS NULL OR action NOT IN ('start', 'stop') THEN 'action' ELSE 'no_time' END AS reason
FROM cmd WHERE action IS NULL OR action NOT IN ('start', 'stop') OR ts IS NULL
UNION ALL
SELECT seq, reason FROM outcome WHERE reason IS NOT NULL
"""


def tasks_named_like(term_lowered_ascii: str) -> str:
    return f"""
SELECT p.name AS project_name, t.name AS task_name
FROM tasks t JOIN projects p ON p.id = t.project_id
WHERE t.name LIKE '%{term_lowered_ascii}%' ESCAPE '\\'
"""


def tasks_named_like_any_case(term: str) -> str:
    return f"""
SELECT p.name AS project_name, t.name AS task_name
FROM tasks t JOIN projects p ON p.id = t.project_id
WHERE lower(t.name) LIKE lower('%{term}%') ESCAPE '\\'
"""
