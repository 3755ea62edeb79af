"""Bookkeeping jobs equal their reference SQL, and change nothing when they run again over what they wrote."""

import pytest

from tests.conftest import assert_same_rows, data_dir, duck_over, rows_of
from workledger.operators import invoices_sql, parties_sql, rates_sql, work_sql
from workledger.plans import bookkeeping as jobs
from workledger.sources.tables import load_tables, table_path

CASES = [
    (jobs.assign_exchange_rates, rates_sql.RATE_PER_DOCUMENT),
    (jobs.double_booked_time, work_sql.SECONDS_WORKED_AND_BOOKED),
    (jobs.settle_invoices, invoices_sql.open_amounts_on(jobs.CLOSING_DAY)),
    (jobs.bill_uninvoiced_work, work_sql.UNINVOICED_WORK_PER_PROJECT),
    (jobs.vat_reports, invoices_sql.VAT_PER_MONTH),
    (jobs.verify_invoice_files, invoices_sql.FILE_STATUS),
    (jobs.allocate_payments, invoices_sql.PAYMENT_SHARES),
    (jobs.partner_statements, invoices_sql.STATEMENT_LINES),
    (jobs.merge_duplicate_tasks, work_sql.MERGED_TASKS),
    (jobs.merge_duplicate_parties, parties_sql.PARTY_OF_EACH_RECORD),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, scale, job, sql):
    assert_same_rows(job(spark, data_dir(scale)), duck_over(data_dir(scale)), sql)


def run_twice(spark, job, tmp_path, changed):
    """The rows of a first run and of a second one over the tables that the first wrote."""
    source, first, second = data_dir("sf0.001"), str(tmp_path / "first"), str(tmp_path / "second")
    before = load_tables(spark, source)
    found = rows_of(job(spark, source, first))
    for name, df in before.items():
        if name not in changed:
            df.write.parquet(table_path(first, name))
    for name in changed:
        after = load_tables(spark, first, [name])[name]
        assert after.columns == before[name].columns
    again = rows_of(job(spark, first, second))
    for name in changed:
        assert rows_of(load_tables(spark, first, [name])[name]) == rows_of(load_tables(spark, second, [name])[name])
    return found, again


@pytest.mark.parametrize(
    "job,changed",
    [(jobs.assign_exchange_rates, ["invoices", "invoice_payments"]), (jobs.settle_invoices, ["invoices"]), (jobs.vat_reports, ["reports"])],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_second_run_finds_the_same(spark, tmp_path, job, changed):
    found, again = run_twice(spark, job, tmp_path, changed)
    assert found and found == again


@pytest.mark.parametrize(
    "job,changed",
    [(jobs.bill_uninvoiced_work, ["day_entries"]), (jobs.allocate_payments, ["invoice_payments"]), (jobs.merge_duplicate_tasks, ["tasks", "day_entries"])],
    ids=lambda x: getattr(x, "__name__", None),
)
def test_second_run_finds_nothing(spark, tmp_path, job, changed):
    found, again = run_twice(spark, job, tmp_path, changed)
    assert found and not again


def test_parties_are_merged_through_chains(spark, tmp_path):
    # Made-up parties: 1, 4 and 9 are linked through 4; blanks and missing numbers link nothing.
    parties = [(4, "b", "12 ab", "cz 1", None), (1, "a", "12AB", None, False), (9, "c", " ", "CZ1", True), (2, "a", " ", "", None), (3, "a", None, "", None)]
    schema = "id long, name string, identification_number string, vat string, me boolean"
    spark.createDataFrame(parties, schema).write.parquet(table_path(str(tmp_path / "in"), "trade_subjects"))
    payments = spark.createDataFrame([(1, 9, 4), (2, 2, 77)], "id long, sender_id long, receiver_id long")
    payments.write.parquet(table_path(str(tmp_path / "in"), "payments"))
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    assert rows_of(jobs.merge_duplicate_parties(spark, str(tmp_path / "in"), first)) == [(1, 1), (2, 2), (3, 3), (4, 1), (9, 1)]
    written = load_tables(spark, first, ["trade_subjects", "payments"])
    assert rows_of(written["trade_subjects"].select("id", "identification_number", "me")) == [(1, "12AB", True), (2, " ", None), (3, None, None)]
    assert rows_of(written["payments"].select("id", "sender_id", "receiver_id")) == [(1, 1, 1), (2, 2, 77)]
    assert rows_of(jobs.merge_duplicate_parties(spark, first, second)) == [(1, 1), (2, 2), (3, 3)]
