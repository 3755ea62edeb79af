"""Choosing exchange rates by currency and date.

A *document* is an invoice, dated by its taxable supply (or else by its issue),
or an allocation of a payment, dated by and in the currency of the payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

Db = dict[str, DataFrame]

HOME_CURRENCY = "CZK"


def home_currencies(db: Db, home: str = HOME_CURRENCY) -> DataFrame:
    return db["currencies"].where(F.col("short_name") == home).select(F.col("id").alias("home_id"))


def rates_to_home(db: Db, home: str = HOME_CURRENCY) -> DataFrame:
    """``rate_id``, ``currency_id``, ``date`` and ``rate`` of the known rates from other currencies to the home currency."""
    own = home_currencies(db, home)
    rates = db["exchange_rates"].where("rate is not null")
    rates = rates.join(own, F.col("to_currency_id") == F.col("home_id"), "left_semi")
    rates = rates.join(own, F.col("from_currency_id") == F.col("home_id"), "left_anti")
    return rates.select(F.col("id").alias("rate_id"), F.col("from_currency_id").alias("currency_id"), "date", "rate")


def rate_calendar(rates: DataFrame) -> DataFrame:
    """``currency_id``, ``day`` and ``latest_id``: the newest rate on every day from a currency's first rate to the last date of all.

    The calendar turns "latest rate on or before" into a join on equal keys.  It
    has one row per currency and day, however many documents there are.
    """
    end = rates.agg(F.max("date")).first()[0]
    daily = rates.groupBy("currency_id", "date").agg(F.min("rate_id").alias("latest_id"))
    following = F.lead("date").over(Window.partitionBy("currency_id").orderBy("date"))
    until = F.coalesce(F.date_sub(following, 1), F.lit(end).cast("date"))
    spans = daily.select("currency_id", "latest_id", "date", until.alias("until"))
    return spans.select("currency_id", "latest_id", F.explode(F.sequence("date", "until")).alias("day"))


def with_exchange_rates(docs: DataFrame, db: Db, currency: str, date: str, home: str = HOME_CURRENCY) -> DataFrame:
    """``docs`` with the ``exchange_rate_id`` that fits the currency and date in the named columns.

    A stored id is kept if its rate is one from the document's currency to the
    home currency, whatever its date.  Otherwise the latest rate on or before
    the date is taken, on one day the one with the smallest id.  The id is NULL
    for the home currency and where nothing fits.
    """
    rates = rates_to_home(db, home)
    end = F.lit(rates.agg(F.max("date")).first()[0]).cast("date")
    stored = rates.select(F.col("rate_id").alias("exchange_rate_id"), F.col("currency_id").alias("_stored_currency"))
    calendar = rate_calendar(rates).select(F.col("currency_id").alias("_currency"), F.col("day").alias("_day"), "latest_id")
    same_day = (F.col(currency) == F.col("_currency")) & (F.least(F.col(date), end) == F.col("_day")) & F.col(date).isNotNull()
    kept = F.when(F.col("_stored_currency") == F.col(currency), F.col("exchange_rate_id"))
    found = docs.join(stored, "exchange_rate_id", "left").join(calendar, same_day, "left")
    return found.withColumn("exchange_rate_id", F.coalesce(kept, "latest_id")).select(*docs.columns)


def assign_exchange_rates(db: Db, home: str = HOME_CURRENCY) -> Db:
    """``invoices`` and ``invoice_payments`` with the exchange rate that fits each row."""
    invoices = db["invoices"].withColumn("_date", F.coalesce("taxable_supply_date", "generated_on"))
    paid = db["payments"].select(F.col("id").alias("payment_id"), F.col("currency_id").alias("_currency_id"), F.col("date").alias("_date"))
    allocated = db["invoice_payments"].join(paid, "payment_id", "left")
    return {
        "invoices": with_exchange_rates(invoices, db, "currency_id", "_date", home).select(*db["invoices"].columns),
        "invoice_payments": with_exchange_rates(allocated, db, "_currency_id", "_date", home).select(*db["invoice_payments"].columns),
    }
