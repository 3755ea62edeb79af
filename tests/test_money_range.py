"""Amounts of any size are summed."""

from workledger.operators.money import allocated_in_czk


def test_huge_products_are_summed(spark):
    # Made-up amounts; the second payment has a product beyond the exact range.
    payments = spark.createDataFrame(
        [(1, 0.1, 1), (1, 0.2, 1), (2, 1e21, 1), (2, 5.0, 1), (3, None, 1)],
        "payment_id long, amount double, exchange_rate_id long",
    )
    rates = spark.createDataFrame([(1, 1.0)], "id long, rate double")
    rows = allocated_in_czk({"invoice_payments": payments, "exchange_rates": rates}).collect()
    assert {r.payment_id: r.in_czk for r in rows} == {1: 0.3, 2: 1e21, 3: None}
