"""SQL for the rate of every invoice and payment allocation."""

RATE_PER_DOCUMENT = """
WITH home AS (SELECT id FROM currencies WHERE short_name = 'CZK'),
rates AS (
  SELECT * FROM exchange_rates
  WHERE rate IS NOT NULL AND to_currency_id IN (FROM home) AND from_currency_id NOT IN (FROM home)
),
documents AS (
  SELECT 'invoices' AS table_name, id, currency_id, coalesce(taxable_supply_date, generated_on) AS date, exchange_rate_id
  FROM invoices
  UNION ALL
  SELECT 'invoice_payments', a.id, p.currency_id, p.date, a.exchange_rate_id
  FROM invoice_payments a LEFT JOIN payments p ON p.id = a.payment_id
),
first_of_day AS (SELECT from_currency_id, date, min(id) AS id FROM rates GROUP BY ALL),
chosen AS (
  SELECT d.table_name, d.id, coalesce(s.id, r.id) AS exchange_rate_id
  FROM documents d
  LEFT JOIN rates s ON s.id = d.exchange_rate_id AND s.from_currency_id = d.currency_id
  ASOF LEFT JOIN first_of_day r ON r.from_currency_id = d.currency_id AND r.date <= d.date
)
SELECT c.table_name, c.id, c.exchange_rate_id, r.rate
FROM chosen c LEFT JOIN rates r ON r.id = c.exchange_rate_id
"""
