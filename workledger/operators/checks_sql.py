"""Reference SQL for the integrity checks (DuckDB dialect), over the stored
bookkeeping and timesheet tables registered under their own names.  One
SELECT per rule and column, written as plain predicates and subqueries;
tests compare each check with it.
"""

from workledger.schema import CORE_TABLES, TABLES

_GIVEN = [TABLES[name] for name in CORE_TABLES]


def _row(table: str, column: str, rule: str, value: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
        f"CAST(id AS BIGINT) AS row_id, CAST({value} AS VARCHAR) AS value FROM {table}"
    )


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


NULLS_IN_REQUIRED_COLUMNS = _union(
    [
        f"{_row(t.name, c.name, 'not_null', 'NULL')} WHERE {c.name} IS NULL"
        for t in _GIVEN
        for c in t.columns
        if c.required
    ]
)

REPEATED_KEYS = _union(
    [
        f"{_row(t.name, c.name, 'unique', c.name)} WHERE {c.name} IN "
        f"(SELECT {c.name} FROM {t.name} WHERE {c.name} IS NOT NULL GROUP BY {c.name} HAVING count(*) > 1)"
        for t in _GIVEN
        for c in t.columns
        if c.unique
    ]
)

_PRESENT = set(CORE_TABLES)

REFERENCES_WITHOUT_PARENT = _union(
    [
        f"{_row(t.name, c.name, 'foreign_key', c.name)} WHERE {c.name} IS NOT NULL"
        + (
            f" AND {c.name} NOT IN (SELECT id FROM {c.references} WHERE id IS NOT NULL)"
            if c.references in _PRESENT
            else ""
        )
        for t in _GIVEN
        for c in t.columns
        if c.references
    ]
)


def _quoted(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


VALUES_OUTSIDE_ENUMS = _union(
    [
        f"{_row(t.name, c.name, 'enum', c.name)} WHERE {c.name} IS NOT NULL AND {c.name} NOT IN ({_quoted(c.enum)})"
        for t in _GIVEN
        for c in t.columns
        if c.enum
    ]
)

STRINGS_OVER_LIMIT = _union(
    [
        f"{_row(t.name, c.name, 'length', c.name)} WHERE length(rtrim({c.name}, ' ')) > {c.max_length}"
        for t in _GIVEN
        for c in t.columns
        if c.max_length
    ]
)

_ALL = _union(
    [
        NULLS_IN_REQUIRED_COLUMNS,
        REPEATED_KEYS,
        REFERENCES_WITHOUT_PARENT,
        VALUES_OUTSIDE_ENUMS,
        STRINGS_OVER_LIMIT,
    ]
)


def _stored_rows_per_id(table: str) -> str:
    return f"SELECT '{table}' AS table_name, id AS row_id, count(*) AS rows FROM {table} GROUP BY id"


QUARANTINED_IDS = f"""
SELECT v.table_name, v.row_id, list_sort(list(DISTINCT v.rule)) AS rules, any_value(s.rows) AS rows
FROM ({_ALL}) v
JOIN ({_union([_stored_rows_per_id(t.name) for t in _GIVEN])}) s
  ON s.table_name = v.table_name AND s.row_id IS NOT DISTINCT FROM v.row_id
GROUP BY v.table_name, v.row_id
"""
