"""Invoice and payment reports.

Own parties are ``trade_subjects`` rows with ``me`` true (false and NULL are
not own).  A document between two own parties is both incoming and
outgoing.  Amounts are converted to CZK with the rate found by id only; a
missing id, a missing rate row or a NULL rate counts as 1, also for a
foreign currency.  Nothing is rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Db = dict[str, DataFrame]


def own_party_ids(db: Db) -> DataFrame:
    return db["trade_subjects"].where(F.col("me")).select(F.col("id").alias("_own_id"))


def _party_names(db: Db, key: str, label: str) -> DataFrame:
    return db["trade_subjects"].select(F.col("id").alias(key), F.col("name").alias(label))


def _currency_names(db: Db) -> DataFrame:
    return db["currencies"].select(F.col("id").alias("currency_id"), F.col("short_name").alias("currency"))


def _rates(db: Db, key: str) -> DataFrame:
    return db["exchange_rates"].select(F.col("id").alias(key), F.col("rate").alias("_rate"))


# Exact decimal type for sums of money products: 20 integer and 18 fractional digits.
EXACT = "decimal(38,18)"


def _rate():
    return F.coalesce(F.col("_rate"), F.lit(1.0))



def _invoices_of(db: Db, own_side: str, other_side: str, other_label: str) -> DataFrame:
    inv = db["invoices"].select(
        "id",
        "sequence_number",
        "supplier_id",
        "client_id",
        "generated_on",
        "taxable_supply_date",
        "currency_id",
        "total_corrected_base_amount",
        "total_corrected_vat",
        "reverse_charge",
        "note",
        "exchange_rate_id",
    )
    return (
        inv.join(own_party_ids(db), F.col(own_side) == F.col("_own_id"), "left_semi")
        .join(_party_names(db, other_side, other_label), other_side)
        .join(_currency_names(db), "currency_id")
    )


def incoming_invoices(db: Db, ordered: bool = True) -> DataFrame:
    """Invoices an own party received, with the supplier's name; latest supply date first."""
    out = _invoices_of(db, "client_id", "supplier_id", "supplier").select(
        "id",
        "sequence_number",
        "supplier",
        "generated_on",
        "taxable_supply_date",
        F.col("total_corrected_base_amount").alias("base"),
        F.col("total_corrected_vat").alias("vat"),
        "reverse_charge",
        "note",
        "currency",
    )
    return out.orderBy(F.col("taxable_supply_date").desc_nulls_first()) if ordered else out


def outgoing_invoices(db: Db, ordered: bool = True) -> DataFrame:
    """Invoices an own party issued, with the client's name and amounts in CZK."""
    base = F.col("total_corrected_base_amount")
    vat = F.col("total_corrected_vat")
    out = (
        _invoices_of(db, "supplier_id", "client_id", "client")
        .join(_rates(db, "exchange_rate_id"), "exchange_rate_id", "left")
        .select(
            "id",
            "sequence_number",
            "client",
            "generated_on",
            "taxable_supply_date",
            base.alias("base"),
            vat.alias("vat"),
            "reverse_charge",
            "note",
            "currency",
            (_rate() * base).alias("base_in_czk"),
            (_rate() * (base + vat)).alias("total_in_czk"),
        )
    )
    return out.orderBy(F.col("taxable_supply_date").desc_nulls_first()) if ordered else out


def allocated_in_czk(db: Db) -> DataFrame:
    """Per payment, the sum of rate × amount over its allocations (``in_czk``).

    Allocations are aggregated by payment before they meet the payments,
    with a partial aggregate on the map side.  The products are summed as
    exact decimals and rounded to a double once, so the result does not
    depend on how the allocations are partitioned or ordered.  Only a payment
    with a product or sum of 1e20 or more is summed as doubles.
    """
    product = _rate() * F.col("amount")
    alloc = db["invoice_payments"].select("payment_id", "amount", "exchange_rate_id")
    return (
        alloc.join(_rates(db, "exchange_rate_id"), "exchange_rate_id", "left")
        .groupBy("payment_id")
        .agg(
            F.try_sum(product.try_cast(EXACT)).cast("double").alias("_exact"),
            (F.count(product) == F.count(product.try_cast(EXACT))).alias("_fits"),
            F.sum(product).alias("_rounded"),
        )
        .select("payment_id", F.coalesce(F.when(F.col("_fits"), F.col("_exact")), F.col("_rounded")).alias("in_czk"))
    )


def _payments_of(db: Db, own_side: str, other_side: str, other_label: str, ordered: bool) -> DataFrame:
    pay = db["payments"].select("id", "date", "amount", "currency_id", "sender_id", "receiver_id")
    out = (
        pay.join(own_party_ids(db), F.col(own_side) == F.col("_own_id"), "left_semi")
        .join(_party_names(db, other_side, other_label), other_side)
        .join(_currency_names(db), "currency_id")
        .join(allocated_in_czk(db).withColumnRenamed("payment_id", "id"), "id", "left")
        .select("id", "date", other_label, "amount", "currency", "in_czk")
    )
    return out.orderBy(F.col("date").desc_nulls_first()) if ordered else out


def incoming_payments(db: Db, ordered: bool = True) -> DataFrame:
    """Payments an own party received; ``supplier`` is whoever paid."""
    return _payments_of(db, "receiver_id", "sender_id", "supplier", ordered)


def outgoing_payments(db: Db, ordered: bool = True) -> DataFrame:
    """Payments an own party sent; ``client`` is whoever was paid."""
    return _payments_of(db, "sender_id", "receiver_id", "client", ordered)
