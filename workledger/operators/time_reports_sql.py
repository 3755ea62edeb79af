"""Reference SQL for the time reports, in plain SQL over tables registered
under their own names (DuckDB dialect).  Tests compare each report with the
query here; the SQL states the result directly as joins and groupings.
"""

_CHAIN_JOIN = """
FROM day_entries de
JOIN tasks t ON t.id = de.task_id
JOIN projects p ON p.id = t.project_id
JOIN trade_subjects c ON c.id = p.trade_subject_id
WHERE de.start IS NOT NULL AND de.stop IS NOT NULL
"""

_SECONDS = "CAST(de.stop AS BIGINT) - CAST(de.start AS BIGINT)"
_WRAPPED = f"(({_SECONDS}) % 86400 + 86400) % 86400"

SECONDS_PER_DAY_AND_TASK = f"""
SELECT c.id AS client_id, p.id AS project_id, t.id AS task_id,
       c.name AS client_name, p.name AS project_name, t.name AS task_name,
       de.date AS date, CAST(sum({_SECONDS}) AS BIGINT) AS total
{_CHAIN_JOIN}
GROUP BY de.date, t.id, t.name, p.id, p.name, c.id, c.name
"""

WRAPPED_SECONDS_PER_DAY_AND_TASK = f"""
SELECT c.id AS client_id, p.id AS project_id, t.id AS task_id,
       c.name AS client_name, p.name AS project_name, t.name AS task_name,
       de.date AS date, CAST(sum({_WRAPPED}) AS BIGINT) AS total
{_CHAIN_JOIN}
GROUP BY de.date, t.id, t.name, p.id, p.name, c.id, c.name
"""

SECONDS_PER_DAY = f"""
SELECT de.date AS date, CAST(sum({_SECONDS}) AS BIGINT) AS total
{_CHAIN_JOIN}
GROUP BY de.date
"""

SEVEN_LATEST_DAYS = f"""
SELECT date, total FROM ({SECONDS_PER_DAY}) d
ORDER BY date DESC NULLS FIRST
LIMIT 7
"""


def seconds_per_task_on(day: str) -> str:
    return f"""
SELECT c.id AS client_id, p.id AS project_id, t.id AS task_id,
       c.name AS client_name, p.name AS project_name, t.name AS task_name,
       de.date AS date, CAST(sum({_SECONDS}) AS BIGINT) AS total
{_CHAIN_JOIN} AND de.date = DATE '{day}'
GROUP BY de.date, t.id, t.name, p.id, p.name, c.id, c.name
"""


def entries_on(day: str) -> str:
    return f"SELECT * FROM day_entries WHERE date = DATE '{day}'"


THREE_NEWEST_TASKS = "SELECT * FROM tasks ORDER BY id DESC LIMIT 3"

SECONDS_PER_MONTH_AND_PROJECT = f"""
SELECT c.id AS client_id, p.id AS project_id,
       CAST(year(de.date) AS INTEGER) AS year, CAST(month(de.date) AS INTEGER) AS month,
       c.name AS client_name, p.name AS project_name, CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY year(de.date), month(de.date), p.id, p.name, c.id, c.name
"""

SECONDS_PER_MONTH = f"""
SELECT CAST(year(de.date) AS INTEGER) AS year, CAST(month(de.date) AS INTEGER) AS month,
       CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY year(de.date), month(de.date)
"""


def seconds_per_project_in_month_of(day: str) -> str:
    return f"""
SELECT * FROM ({SECONDS_PER_MONTH_AND_PROJECT}) m
WHERE year = year(DATE '{day}') AND month = month(DATE '{day}')
"""


SECONDS_PER_YEAR_AND_PROJECT = f"""
SELECT c.id AS client_id, p.id AS project_id, CAST(year(de.date) AS INTEGER) AS year,
       c.name AS client_name, p.name AS project_name, CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY year(de.date), p.id, p.name, c.id, c.name
"""

SECONDS_PER_YEAR = f"""
SELECT CAST(year(de.date) AS INTEGER) AS year, CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY year(de.date)
"""


def seconds_per_project_in_year_of(day: str) -> str:
    return f"SELECT * FROM ({SECONDS_PER_YEAR_AND_PROJECT}) y WHERE year = year(DATE '{day}')"


def _per_task(seconds: str) -> str:
    return f"""
SELECT c.id AS client_id, c.name AS client_name, p.id AS project_id, p.name AS project_name,
       t.name AS task_name, CAST(sum({seconds}) AS BIGINT) AS total, t.link AS link
{_CHAIN_JOIN}
GROUP BY t.id, t.name, t.link, p.id, p.name, c.id, c.name
"""


SECONDS_PER_TASK = _per_task(_SECONDS)
WRAPPED_SECONDS_PER_TASK = _per_task(_WRAPPED)

SECONDS_PER_PROJECT = f"""
SELECT c.id AS client_id, p.id AS project_id, c.name AS client_name, p.name AS project_name,
       CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY p.id, p.name, c.id, c.name
"""

SECONDS_PER_CLIENT_AND_PROJECT = f"""
SELECT c.id AS client_id, c.name AS client_name, CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY p.id, c.id, c.name
"""

SECONDS_PER_CLIENT = f"""
SELECT c.id AS client_id, c.name AS client_name, CAST(sum({_SECONDS}) AS BIGINT) AS sum
{_CHAIN_JOIN}
GROUP BY c.id, c.name
"""

_OPEN_WITH_CHAIN = """
FROM day_entries de
JOIN tasks t ON t.id = de.task_id
JOIN projects p ON p.id = t.project_id
JOIN trade_subjects c ON c.id = p.trade_subject_id
WHERE de.stop IS NULL
"""

NEWEST_RUNNING_TASK = f"""
SELECT c.id AS client_id, p.id AS project_id, t.id AS task_id,
       c.name AS client_name, p.name AS project_name, t.name AS task_name
{_OPEN_WITH_CHAIN}
ORDER BY de.id DESC
LIMIT 1
"""

NEWEST_RUNNING_TASK_PER_WORKER = f"""
SELECT worker_id, client_id, project_id, task_id, client_name, project_name, task_name FROM (
  SELECT de.worker_id, c.id AS client_id, p.id AS project_id, t.id AS task_id,
         c.name AS client_name, p.name AS project_name, t.name AS task_name,
         row_number() OVER (PARTITION BY de.worker_id ORDER BY de.id DESC) AS rn
  {_OPEN_WITH_CHAIN}
) x WHERE rn = 1
"""

NEWEST_RUNNING_TASK_NAMES = f"SELECT task_name, project_name FROM ({NEWEST_RUNNING_TASK}) x"

NEWEST_RUNNING_TASK_NAMES_PER_WORKER = (
    f"SELECT worker_id, task_name, project_name FROM ({NEWEST_RUNNING_TASK_PER_WORKER}) x"
)

_GRAND_TOTAL = f"(SELECT CAST(sum({_SECONDS}) AS BIGINT) {_CHAIN_JOIN})"

GRAND_TOTAL_PER_REPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, {_GRAND_TOTAL} AS total"
    for name in [
        "day_time_reports",
        "day_overview",
        "month_time_reports",
        "month_overview",
        "year_time_reports",
        "year_overview",
        "task_overview",
        "project_overview",
        "client_overview",
    ]
)
