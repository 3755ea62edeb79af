"""Totals, settlement, tax and files of invoices.

Own parties are ``trade_subjects`` rows with ``me`` true.  Sums of money do not
depend on how the rows are partitioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from workledger.functions.columns import exact_sum
from workledger.operators.money import own_party_ids

Db = dict[str, DataFrame]

LEAST_OPEN = 0.005
VAT = "vat"
INVOICE = "invoice"
FILES = ("original", "translated")


def computed_totals(db: Db) -> DataFrame:
    """``id``, ``total_computed_base_amount`` and ``total_computed_vat`` of every invoice, from its lines.

    Both are NULL for an invoice without lines, or with a line whose amount,
    article or price is unknown, so no total is too low.  A line whose article
    has no known VAT charge adds no VAT.
    """
    vat = db["vat_charges"].select(F.col("id").alias("vat_id"), "percentage")
    articles = db["articles"].join(vat, "vat_id", "left").select(F.col("id").alias("article_id"), "unit_price", "percentage")
    base = F.col("amount") * F.col("unit_price")
    lines = db["invoice_articles"].select("invoice_id", "article_id", "amount").join(articles, "article_id", "left")
    complete = F.count("*") == F.count(base)
    totals = lines.groupBy(F.col("invoice_id").alias("id")).agg(
        F.when(complete, exact_sum(base)).alias("total_computed_base_amount"),
        F.when(complete, exact_sum(F.coalesce(base * F.col("percentage") / 100, F.lit(0.0)))).alias("total_computed_vat"),
    )
    return db["invoices"].select("id").join(totals, "id", "left")


def _replaced(invoices: DataFrame, new: DataFrame) -> DataFrame:
    """``invoices`` with the columns of ``new`` in place of their own; both have the same ids."""
    fresh = [c for c in new.columns if c != "id"]
    return invoices.drop(*fresh).join(new, "id").select(*invoices.columns)


def with_computed_totals(db: Db, totals: DataFrame) -> DataFrame:
    return _replaced(db["invoices"], totals)


def _rate_of(db: Db, key: str, name: str) -> DataFrame:
    """Rates by id.  One of 0 is as good as none."""
    return db["exchange_rates"].where("rate <> 0").select(F.col("id").alias(key), F.col("rate").alias(name))


def settled_invoices(db: Db, as_of: str) -> DataFrame:
    """What is settled, open and overdue on the day ``as_of`` of every invoice of an own party.

    Amounts are in the invoice's currency: an allocation of a payment in
    another one is converted by its own rate and the invoice's.  ``total``,
    ``open`` and ``paid`` are NULL if the invoice has no amount.  An invoice counts
    as paid when less than ``LEAST_OPEN`` is open.
    """
    own = own_party_ids(db)
    mine = [db["invoices"].join(own, F.col(side) == F.col("_own_id"), "left_semi").select("id") for side in ("supplier_id", "client_id")]
    columns = ["id", "currency_id", "exchange_rate_id", "due_date", "total_corrected_base_amount", "total_corrected_vat"]
    invoices = db["invoices"].select(*columns).join(mine[0].union(mine[1]), "id", "left_semi")

    payments = db["payments"].select(F.col("id").alias("payment_id"), F.col("currency_id").alias("_paid_in"))
    allocated = db["invoice_payments"].join(payments, "payment_id").join(_rate_of(db, "exchange_rate_id", "_rate"), "exchange_rate_id", "left")
    in_home = F.col("amount") * F.coalesce("_rate", F.lit(1.0))
    sums = allocated.groupBy("invoice_id", "_paid_in").agg(exact_sum(F.col("amount")).alias("_amount"), exact_sum(in_home).alias("_in_home"))

    billed = invoices.join(_rate_of(db, "exchange_rate_id", "_rate"), "exchange_rate_id", "left")
    same = F.col("_paid_in") == F.col("currency_id")
    share = F.when(same, F.col("_amount")).otherwise(F.col("_in_home") / F.coalesce("_rate", F.lit(1.0)))
    settled = (
        billed.select("id", "currency_id", "_rate")
        .join(sums, F.col("id") == F.col("invoice_id"))
        .groupBy("id")
        .agg(exact_sum(share).alias("settled"))
    )
    total = F.col("total_corrected_base_amount") + F.coalesce("total_corrected_vat", F.lit(0.0))
    found = invoices.join(settled, "id", "left").select("id", "due_date", total.alias("total"), F.coalesce("settled", F.lit(0.0)).alias("settled"))
    left = F.col("total") - F.col("settled")
    found = found.withColumn("open", F.when(F.abs(left) < LEAST_OPEN, 0.0).otherwise(left))
    overdue = (F.col("open") > 0) & (F.col("due_date") < F.lit(as_of).cast("date"))
    days = F.when(overdue, F.date_diff(F.lit(as_of).cast("date"), "due_date")).otherwise(0)
    return found.select("id", "total", "settled", "open", (F.col("open") <= 0).alias("paid"), days.cast("int").alias("days_overdue"))


def with_paid_flags(db: Db, settled: DataFrame) -> DataFrame:
    """``invoices`` with the paid flag of those that ``settled`` lists; the others keep theirs."""
    flags = settled.select("id", F.col("paid").alias("_paid"), F.lit(True).alias("_settled"))
    paid = F.when(F.col("_settled"), F.col("_paid")).otherwise(F.col("paid"))
    return db["invoices"].join(flags, "id", "left").withColumn("paid", paid).select(*db["invoices"].columns)


def vat_balances(db: Db) -> DataFrame:
    """Per month, the VAT in CZK of invoices that own parties issued minus that of invoices they received.

    ``date`` (the month's last day), ``type``, ``to_pay`` and ``to_receive``.
    Invoices between two own parties or between two others do not count, nor do
    those without VAT or supply date.  An unknown rate counts as 1.
    """
    own = own_party_ids(db).distinct()
    issuer, receiver = (own.select(F.col("_own_id").alias(side), F.lit(1).alias(f"_{side}")) for side in ("supplier_id", "client_id"))
    rates = db["exchange_rates"].select(F.col("id").alias("exchange_rate_id"), F.col("rate").alias("_rate"))
    dated = db["invoices"].where("total_corrected_vat is not null and taxable_supply_date is not null")
    dated = dated.select("supplier_id", "client_id", "exchange_rate_id", "taxable_supply_date", "total_corrected_vat")
    sided = dated.join(issuer, "supplier_id", "left").join(receiver, "client_id", "left").join(rates, "exchange_rate_id", "left")
    sign = F.coalesce("_supplier_id", F.lit(0)) - F.coalesce("_client_id", F.lit(0))
    vat = sign * F.coalesce("_rate", F.lit(1.0)) * F.col("total_corrected_vat")
    balance = sided.where(sign != 0).groupBy(F.last_day("taxable_supply_date").alias("date")).agg(exact_sum(vat).alias("_balance"))
    return balance.select(
        "date",
        F.lit(VAT).alias("type"),
        F.greatest("_balance", F.lit(0.0)).alias("to_pay"),
        F.greatest(-F.col("_balance"), F.lit(0.0)).alias("to_receive"),
    )


def with_vat_reports(db: Db, balances: DataFrame) -> DataFrame:
    """``reports`` with one VAT report for each month of ``balances``.

    A month's stored report keeps its id, as payments refer to it; new ones get
    ids above all others, in the order of their dates.
    """
    reports = db["reports"]
    of_vat = F.col("type") == VAT
    stored = reports.where(of_vat).groupBy("date").agg(F.min("id").alias("_stored_id"))
    known = balances.join(stored, "date", "left")
    highest = F.lit(reports.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    # One row per month, so a single window holds them all.
    number = F.row_number().over(Window.partitionBy(F.col("_stored_id").isNull()).orderBy("date"))
    new = known.withColumn("id", F.coalesce("_stored_id", (highest + number).cast("long"))).select(*reports.columns)
    months = balances.select("date")
    others = reports.where(~of_vat | F.col("type").isNull()).unionByName(reports.where(of_vat).join(months, "date", "left_anti").select(*reports.columns))
    return others.unionByName(new)


def _file_status(content: Column, checksum: Column) -> Column:
    same = F.md5(content) == F.lower(checksum)
    return (
        F.when(content.isNull() & checksum.isNull(), None)
        .when(checksum.isNull(), "no_checksum")
        .when(content.isNull(), "no_file")
        .when(same, "ok")
        .otherwise("changed")
    )


def verify_invoice_files(db: Db) -> DataFrame:
    """``id``, ``file`` and ``status`` of every stored invoice file or checksum.

    The status is ``ok``, ``changed``, ``no_file`` or ``no_checksum``.  Files are read
    where they are stored and never shuffled.  Checksums are compared in any case.
    """
    checked = [
        F.struct(F.lit(name).alias("file"), _file_status(F.col(f"{name}_invoice"), F.col(f"{name}_invoice_md5")).alias("status"))
        for name in FILES
    ]
    return db["invoices"].select("id", F.explode(F.array(*checked)).alias("_f")).select("id", "_f.file", "_f.status").where("status is not null")


def _cents(amount: Column) -> Column:
    return (F.round(amount, 2).cast("decimal(38,2)") * 100).cast("decimal(38,0)")


def allocate_payments(db: Db, as_of: str) -> DataFrame:
    """``payment_id``, ``invoice_id`` and ``amount`` for payments that no invoice is linked to yet.

    Between the same client, supplier and currency, payments in the order of
    date and id fill open invoices in the order of issue and id.  Laid end to end,
    the payments and the invoices are two rulers of cents; a payment pays an invoice
    where their stretches overlap.  All stretches between two marks are found in one pass.
    """
    parties = ["client_id", "supplier_id", "currency_id"]
    linked = db["invoice_payments"].select(F.col("payment_id").alias("id")).distinct()
    free = db["payments"].where((F.col("type") == INVOICE) & F.col("date").isNotNull() & (_cents(F.col("amount")) > 0)).join(linked, "id", "left_anti")
    free = free.select("id", F.col("sender_id").alias("client_id"), F.col("receiver_id").alias("supplier_id"), "currency_id", "date", F.col("amount").alias("due"))
    due = settled_invoices(db, as_of).where(_cents(F.col("open")) > 0).select("id", F.col("open").alias("due"))
    bills = db["invoices"].select("id", *parties, F.col("generated_on").alias("date")).join(due, "id")

    def marks(rows: DataFrame, name: str) -> DataFrame:
        upto = F.sum(_cents(F.col("due"))).over(Window.partitionBy(*parties).orderBy("date", "id").rowsBetween(Window.unboundedPreceding, 0))
        return rows.select(*parties, upto.alias("mark"), *(F.when(F.lit(name == n), F.col("id")).alias(n) for n in ("payment_id", "invoice_id")))

    back = Window.partitionBy(*parties).orderBy(F.desc("mark"))
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    rulers = marks(free, "payment_id").unionByName(marks(bills, "invoice_id"))
    shares = rulers.select(
        F.last("payment_id", ignorenulls=True).over(so_far).alias("payment_id"),
        F.last("invoice_id", ignorenulls=True).over(so_far).alias("invoice_id"),
        (F.col("mark") - F.coalesce(F.lead("mark").over(back), F.lit(0))).alias("cents"),
    )
    paid = shares.where("payment_id is not null and invoice_id is not null and cents > 0")
    return paid.select("payment_id", "invoice_id", (F.col("cents").cast("double") / 100).alias("amount"))


def partner_statements(db: Db) -> DataFrame:
    """Every invoice and invoice payment between an own party and a partner, with the running balance.

    An amount is positive when the document comes from the own party; a
    positive ``balance`` is owed by the partner.  Each currency has its own
    balance.  A document between two own parties is on the statements of both.
    """
    vat = F.coalesce("total_corrected_vat", F.lit(0.0))
    columns = ["date", "document", "id", "currency_id", "_from", "_to", "_amount"]
    invoices = db["invoices"].select(
        F.col("generated_on").alias("date"), F.lit("invoice").alias("document"), "id", "currency_id",
        F.col("supplier_id").alias("_from"), F.col("client_id").alias("_to"), (F.col("total_corrected_base_amount") + vat).alias("_amount"),
    )
    payments = db["payments"].where(F.col("type") == INVOICE).select(
        "date", F.lit("payment").alias("document"), "id", "currency_id",
        F.col("sender_id").alias("_from"), F.col("receiver_id").alias("_to"), F.col("amount").alias("_amount"),
    )
    documents = reduce(DataFrame.unionByName, (d.select(*columns) for d in (invoices, payments)))
    documents = documents.where("date is not null and _amount is not null and _from <> _to")
    amount = F.round("_amount", 2).cast("decimal(38,2)")
    sides = F.array(
        F.struct(F.col("_from").alias("own_id"), F.col("_to").alias("partner_id"), amount.alias("amount")),
        F.struct(F.col("_to").alias("own_id"), F.col("_from").alias("partner_id"), (-amount).alias("amount")),
    )
    rows = documents.select("currency_id", "date", "document", "id", F.explode(sides).alias("_s")).select("*", "_s.*").drop("_s")
    rows = rows.join(own_party_ids(db), F.col("own_id") == F.col("_own_id"), "left_semi")
    upto = Window.partitionBy("own_id", "partner_id", "currency_id").orderBy("date", "document", "id").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum("amount").over(upto).cast("decimal(38,2)").alias("balance")
    return rows.select("own_id", "partner_id", "currency_id", "date", "document", "id", "amount", balance)
