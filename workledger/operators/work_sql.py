"""SQL for double booking, billing and merging of tasks."""

SECONDS_WORKED_AND_BOOKED = """
WITH entries AS (
  SELECT DISTINCT ON (id) * FROM day_entries WHERE date IS NOT NULL AND start IS NOT NULL AND stop IS NOT NULL
),
pieces AS (
  SELECT worker_id, date, start AS a, CASE WHEN stop < start THEN 86400 ELSE stop END AS b FROM entries
  UNION ALL SELECT worker_id, (date + INTERVAL 1 DAY)::DATE, 0, stop FROM entries WHERE stop < start
),
reached AS (
  SELECT *, coalesce(max(b) OVER (PARTITION BY worker_id, date ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM pieces WHERE a < b
)
SELECT worker_id, date, sum(b - a)::BIGINT AS booked, sum(greatest(0, b - greatest(a, earlier)))::BIGINT AS worked,
       (sum(b - a) - sum(greatest(0, b - greatest(a, earlier))))::BIGINT AS double_booked
FROM reached GROUP BY worker_id, date
"""

UNINVOICED_WORK_PER_PROJECT = """
WITH entries AS (
  SELECT DISTINCT ON (id) * FROM day_entries WHERE start IS NOT NULL AND stop IS NOT NULL AND NOT coalesce(invoiced, false)
),
links AS (SELECT DISTINCT id AS task_id, project_id FROM tasks)
SELECT p.id AS project_id, p.name AS project_name, c.id AS client_id, c.name AS client_name,
       count(*)::BIGINT AS entries, sum(e.stop::BIGINT - e.start)::BIGINT AS total
FROM entries e JOIN links USING (task_id) JOIN projects p ON p.id = links.project_id JOIN trade_subjects c ON c.id = p.trade_subject_id
GROUP BY ALL
"""

MERGED_TASKS = """
WITH single AS (SELECT id, any_value(name) AS name, any_value(project_id) AS project_id FROM tasks GROUP BY id HAVING count(*) = 1),
named AS (SELECT id, lower(name) AS name, project_id FROM single WHERE name <> ''),
projects_of AS (SELECT name, CASE WHEN count(DISTINCT project_id) = 1 THEN max(project_id) END AS only_one FROM named GROUP BY name),
placed AS (SELECT n.*, coalesce(n.project_id, only_one) AS place FROM named n JOIN projects_of USING (name)),
kept AS (
  SELECT id, coalesce(min(CASE WHEN project_id IS NOT NULL THEN id END) OVER same, min(id) OVER same) AS kept_id
  FROM placed WINDOW same AS (PARTITION BY name, place)
)
SELECT k.id AS task_id, kept_id, count(DISTINCT e.id)::BIGINT AS entries
FROM kept k LEFT JOIN day_entries e ON e.task_id = k.id WHERE k.id <> kept_id GROUP BY k.id, kept_id
"""
