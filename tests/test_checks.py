"""Integrity checks: reference SQL on stored tables, and planted faults."""

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_over, rows_of
from workledger.operators import checks
from workledger.operators import checks_sql as csql
from workledger.plans import jobs
from workledger.sources.tables import apply_defaults, table_path

CASES = [
    (jobs.check_not_null, csql.NULLS_IN_REQUIRED_COLUMNS),
    (jobs.check_unique, csql.REPEATED_KEYS),
    (jobs.check_foreign_keys, csql.REFERENCES_WITHOUT_PARENT),
    (jobs.check_enums, csql.VALUES_OUTSIDE_ENUMS),
    (jobs.check_lengths, csql.STRINGS_OVER_LIMIT),
    (jobs.validate_and_quarantine, csql.QUARANTINED_IDS),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_check_matches_sql(spark, scale, job, sql):
    source = data_dir(scale)
    assert_same_rows(job(spark, source), duck_over(source), sql)


def _df(spark, table, rows, columns):
    return apply_defaults(spark.createDataFrame(rows, columns), table)


@pytest.fixture()
def planted(spark):
    """Small tables with one fault of each kind next to values that must pass (made up for the test)."""
    return {
        "trade_subjects": _df(spark, "trade_subjects", [(1, "Me Ltd"), (2, None), (3, "Globex")], "id long, name string"),
        "currencies": _df(
            spark,
            "currencies",
            [(1, "CZK"), (2, "ABCDEFGHIJK"), (3, "ABCDEFGHIJ   "), (4, "ÁČĎÉĚÍŇÓŘŠ")],
            "id long, short_name string",
        ),
        "projects": _df(spark, "projects", [(1, 1, "Web"), (2, 99, "Lost")], "id long, trade_subject_id long, name string"),
        "task_types": _df(
            spark,
            "task_types",
            [(1, "dev"), (2, "dev"), (3, "Dev"), (4, None), (5, None)],
            "id long, name string",
        ),
        "tasks": _df(spark, "tasks", [(1, 1, "a"), (1, 1, "b"), (2, 1, None)], "id long, project_id long, name string"),
        "day_entries": _df(spark, "day_entries", [(1, 0), (2, None), (3, 2)], "id long, task_id long"),
        "payments": _df(
            spark,
            "payments",
            [(1, dt.date(2024, 1, 1), "refund", 1, 1, 1), (2, dt.date(2024, 1, 1), "VAT", 1, 1, 1),
             (3, dt.date(2024, 1, 1), "vat", 1, 1, 1)],
            "id long, date date, type string, currency_id long, sender_id long, receiver_id long",
        ),
        "address_links": _df(
            spark, "address_links", [(1, None, None, 1)], "id long, type string, house_number_id long, trade_subject_id long"
        ),
    }


def _found(df):
    return {(r.table_name, r.column_name, r.row_id, r.value) for r in df.collect()}


def test_not_null_reports_missing_name_only(planted):
    found = _found(checks.check_not_null(planted))
    assert ("trade_subjects", "name", 2, None) in found
    assert not any(t == "tasks" for t, *_ in found)
    assert ("address_links", "house_number_id", 1, None) in found


def test_unique_reports_repeats_exactly(planted):
    found = _found(checks.check_unique(planted))
    assert found == {("tasks", "id", 1, "1"), ("task_types", "name", 1, "dev"), ("task_types", "name", 2, "dev")}
    assert len(checks.check_unique(planted).collect()) == 4


def test_foreign_keys(planted):
    found = _found(checks.check_foreign_keys(planted))
    assert ("day_entries", "task_id", 1, "0") in found
    assert ("projects", "trade_subject_id", 2, "99") in found
    assert not any(t == "day_entries" and r == 2 for t, _, r, _ in found)


def test_enums(planted):
    found = _found(checks.check_enums(planted))
    assert found == {("payments", "type", 1, "refund"), ("payments", "type", 2, "VAT")}


def test_lengths(planted):
    found = _found(checks.check_lengths(planted))
    assert found == {("currencies", "short_name", 2, "ABCDEFGHIJK")}


def test_quarantine_splits_every_row(spark, planted, tmp_path):
    summary = rows_of(checks.validate_and_quarantine(spark, planted, str(tmp_path)))
    assert ("tasks", 1, ("unique",), 2) in summary
    for name, df in planted.items():
        clean = spark.read.parquet(f"{tmp_path}/clean/{name}.parquet")
        bad = spark.read.parquet(f"{tmp_path}/quarantine/{name}.parquet")
        assert clean.count() + bad.count() == df.count()


def test_payments_may_refer_to_stored_bank_accounts(spark, tmp_path):
    # Made-up rows: of two payments, one names an account that is not stored.
    source = str(tmp_path / "in")
    rows = {
        "bank_accounts": "1 as id, '1' as number, 1 as bank_id, 1 as currency_id",
        "banks": "1 as id, 'bank' as name, '1' as code, '1' as swift",
        "currencies": "1 as id, 'CZK' as short_name",
        "trade_subjects": "1 as id, 'party' as name",
        "payments": "explode(array(1, 2)) as id, current_date() as date, 'salary' as type, 1 as currency_id, 1 as sender_id, 1 as receiver_id",
    }
    for name, columns in rows.items():
        made = spark.sql(f"select {columns}")
        if name == "payments":
            made = made.withColumn("bank_account_id", made.id)
        apply_defaults(made, name).write.parquet(table_path(source, name))
    found = jobs.validate_and_quarantine(spark, source, str(tmp_path / "out"))
    assert rows_of(found) == [("payments", 2, ("foreign_key",), 1)]
