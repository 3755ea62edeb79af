"""Ready-to-run bookkeeping jobs.

Each takes a session and the folder of the stored tables, writes the tables it
changes below ``target`` (by default a new folder below the checkpoint root), and
returns what it found.  Run over its own result, a job changes nothing more.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from workledger.operators import ids, invoices, parties, rates, work
from workledger.session import checkpoint_root, materialize, new_scratch_dir
from workledger.sources import sinks
from workledger.sources.tables import load_tables

CLOSING_DAY = "2025-12-31"
SETTLEMENT_TABLES = ("invoices", "invoice_payments", "payments", "exchange_rates", "trade_subjects")


def _target(spark: SparkSession, target: str | None) -> str:
    checkpoint_root(spark)
    return target or new_scratch_dir(spark, "bookkeeping")


def assign_exchange_rates(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Give every invoice and payment allocation the exchange rate that fits its currency and date."""
    target = _target(spark, target)
    db = load_tables(spark, source, ["invoices", "invoice_payments", "payments", "exchange_rates", "currencies"])
    written = [
        sinks.stored(df, target, name).select(F.lit(name).alias("table_name"), "id", "exchange_rate_id")
        for name, df in rates.assign_exchange_rates(db).items()
    ]
    rate = db["exchange_rates"].select(F.col("id").alias("exchange_rate_id"), "rate")
    assigned = reduce(DataFrame.unionByName, written).join(rate, "exchange_rate_id", "left")
    return assigned.select("table_name", "id", "exchange_rate_id", "rate")


def double_booked_time(spark: SparkSession, source: str) -> DataFrame:
    """Real working time per worker and day, and how much time is booked more than once."""
    return work.double_booked_time(load_tables(spark, source, ["day_entries"]))


def settle_invoices(spark: SparkSession, source: str, target: str | None = None, as_of: str = CLOSING_DAY) -> DataFrame:
    """Match payments against the invoices of own parties; write ``invoices`` with the new paid flags."""
    db = load_tables(spark, source, SETTLEMENT_TABLES)
    target = _target(spark, target)
    settled = materialize(invoices.settled_invoices(db, as_of), "settled")
    sinks.stored(invoices.with_paid_flags(db, settled), target, "invoices")
    return settled


def bill_uninvoiced_work(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Total the work not yet invoiced per client project; write ``day_entries`` with it marked as invoiced."""
    db = load_tables(spark, source, ["day_entries", "tasks", "projects", "trade_subjects"])
    sinks.write_table(work.with_billed_entries(db), _target(spark, target), "day_entries")
    return work.uninvoiced_work(db)


def compute_invoice_totals(db: dict[str, DataFrame], target: str | None = None) -> DataFrame:
    """Base amount and VAT of every invoice from its lines; write ``invoices`` with them."""
    target = _target(db["invoices"].sparkSession, target)
    totals = materialize(invoices.computed_totals(db), "invoice-totals")
    sinks.stored(invoices.with_computed_totals(db, totals), target, "invoices")
    return totals.withColumnRenamed("id", "invoice_id")


def vat_reports(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """The VAT to pay or receive for each month; write ``reports`` with one VAT report a month."""
    db = load_tables(spark, source, ["invoices", "exchange_rates", "trade_subjects", "reports"])
    target = _target(spark, target)
    balances = materialize(invoices.vat_balances(db), "vat-balances")
    sinks.stored(invoices.with_vat_reports(db, balances), target, "reports")
    return balances


def verify_invoice_files(spark: SparkSession, source: str) -> DataFrame:
    """Compare the stored invoice files with their checksums."""
    return invoices.verify_invoice_files(load_tables(spark, source, ["invoices"]))


def allocate_payments(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Allocate payments without an invoice to open invoices, oldest first; write ``invoice_payments`` with the new rows."""
    db = load_tables(spark, source, SETTLEMENT_TABLES)
    target = _target(spark, target)
    found = materialize(invoices.allocate_payments(db, CLOSING_DAY), "allocated")
    stored = db["invoice_payments"]
    new = ids.assign_ids(found, ["payment_id", "invoice_id"], ids.max_id(stored))
    sinks.stored(stored.unionByName(new, allowMissingColumns=True), target, "invoice_payments")
    return found


def partner_statements(spark: SparkSession, source: str) -> DataFrame:
    """Invoices and payments with each business partner in the order of dates, with the running balance."""
    return invoices.partner_statements(load_tables(spark, source, ["invoices", "payments", "trade_subjects"]))


def merge_duplicate_tasks(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge tasks that share a name; write ``tasks`` without the merged ones and ``day_entries`` pointing at the kept ones."""
    db = load_tables(spark, source, ["tasks", "day_entries"])
    target = _target(spark, target)
    merged = materialize(work.duplicate_tasks(db), "merged-tasks")
    for name, df in work.with_tasks_merged(db, merged).items():
        sinks.write_table(df, target, name)
    return work.with_entry_counts(db, merged)


def merge_duplicate_parties(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Merge parties that share a company or VAT number; write ``trade_subjects`` with one row per party and all tables that refer to them."""
    db = load_tables(spark, source, ["trade_subjects", *parties.REFERRING_TABLES])
    target = _target(spark, target)
    merged = materialize(parties.merged_parties(db), "merged-parties")
    for name, df in parties.with_parties_merged(db, merged).items():
        sinks.write_table(df, target, name)
    return parties.with_party_ids(db, merged)
