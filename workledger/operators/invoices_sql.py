"""SQL for the settlement, tax, files and statements of invoices."""

TOTALS_FROM_LINES = """
WITH lines AS (
  SELECT l.invoice_id, l.amount * a.unit_price AS base, v.percentage
  FROM invoice_articles l LEFT JOIN articles a ON a.id = l.article_id LEFT JOIN vat_charges v ON v.id = a.vat_id
),
totals AS (
  SELECT invoice_id, count(*) = count(base) AS complete, sum(base) AS base, sum(coalesce(base * percentage / 100, 0)) AS vat
  FROM lines GROUP BY invoice_id
)
SELECT i.id AS invoice_id, CASE WHEN complete THEN base END AS total_computed_base_amount,
       CASE WHEN complete THEN vat END AS total_computed_vat
FROM invoices i LEFT JOIN totals t ON t.invoice_id = i.id
"""

_SETTLED = """
WITH own AS (SELECT id FROM trade_subjects WHERE me),
rates AS (SELECT id, rate FROM exchange_rates WHERE rate <> 0),
bills AS (
  SELECT i.*, coalesce(r.rate, 1) AS rate, total_corrected_base_amount + coalesce(total_corrected_vat, 0) AS total
  FROM invoices i LEFT JOIN rates r ON r.id = i.exchange_rate_id
  WHERE i.supplier_id IN (FROM own) OR i.client_id IN (FROM own)
),
paid AS (
  SELECT b.id, sum(CASE WHEN p.currency_id = b.currency_id THEN a.amount ELSE a.amount * coalesce(r.rate, 1) / b.rate END) AS amount
  FROM invoice_payments a JOIN payments p ON p.id = a.payment_id JOIN bills b ON b.id = a.invoice_id
  LEFT JOIN rates r ON r.id = a.exchange_rate_id
  GROUP BY b.id
),
settled AS (
  SELECT b.id, b.supplier_id, b.client_id, b.currency_id, b.generated_on, b.due_date, total, coalesce(amount, 0) AS settled,
         CASE WHEN abs(total - coalesce(amount, 0)) < 0.005 THEN 0 ELSE total - coalesce(amount, 0) END AS open
  FROM bills b LEFT JOIN paid USING (id)
)
"""


def open_amounts_on(day: str) -> str:
    return (
        _SETTLED
        + f"""
SELECT id, total, settled, open, open <= 0 AS paid,
       CASE WHEN open > 0 AND due_date < DATE '{day}' THEN date_diff('day', due_date, DATE '{day}') ELSE 0 END AS days_overdue
FROM settled"""
    )


VAT_PER_MONTH = """
WITH own AS (SELECT id FROM trade_subjects WHERE me),
sided AS (
  SELECT last_day(taxable_supply_date) AS date, coalesce(r.rate, 1) * total_corrected_vat AS vat,
         (supplier_id IN (FROM own))::INT - (client_id IN (FROM own))::INT AS sign
  FROM invoices i LEFT JOIN exchange_rates r ON r.id = i.exchange_rate_id
  WHERE total_corrected_vat IS NOT NULL AND taxable_supply_date IS NOT NULL
),
months AS (SELECT date, sum(sign * vat) AS balance FROM sided WHERE sign <> 0 GROUP BY date)
SELECT date, 'vat' AS type, greatest(balance, 0) AS to_pay, greatest(-balance, 0) AS to_receive FROM months
"""

FILE_STATUS = """
WITH files AS (
  SELECT id, 'original' AS file, original_invoice AS content, original_invoice_md5 AS checksum FROM invoices
  UNION ALL SELECT id, 'translated', translated_invoice, translated_invoice_md5 FROM invoices
)
SELECT id, file, CASE WHEN checksum IS NULL THEN 'no_checksum' WHEN content IS NULL THEN 'no_file'
                      WHEN md5(content) = lower(checksum) THEN 'ok' ELSE 'changed' END AS status
FROM files WHERE content IS NOT NULL OR checksum IS NOT NULL
"""

PAYMENT_SHARES = (
    _SETTLED
    + """,
free AS (
  SELECT id, sender_id AS client_id, receiver_id AS supplier_id, currency_id, date, round(100 * round(amount, 2))::HUGEINT AS cents
  FROM payments WHERE type = 'invoice' AND date IS NOT NULL AND round(amount, 2) > 0
    AND id NOT IN (SELECT payment_id FROM invoice_payments WHERE payment_id IS NOT NULL)
),
due AS (SELECT *, round(100 * round(open, 2))::HUGEINT AS cents FROM settled WHERE round(open, 2) > 0),
p AS (SELECT *, sum(cents) OVER (PARTITION BY client_id, supplier_id, currency_id ORDER BY date, id) AS upto FROM free),
i AS (SELECT *, sum(cents) OVER (PARTITION BY client_id, supplier_id, currency_id ORDER BY generated_on, id) AS upto FROM due)
SELECT p.id AS payment_id, i.id AS invoice_id,
       (least(p.upto, i.upto) - greatest(p.upto - p.cents, i.upto - i.cents))::DOUBLE / 100 AS amount
FROM p JOIN i USING (client_id, supplier_id, currency_id)
WHERE least(p.upto, i.upto) > greatest(p.upto - p.cents, i.upto - i.cents)
"""
)

STATEMENT_LINES = """
WITH documents AS (
  SELECT generated_on AS date, 'invoice' AS document, id, currency_id, supplier_id AS sent_by, client_id AS sent_to,
         total_corrected_base_amount + coalesce(total_corrected_vat, 0) AS amount
  FROM invoices
  UNION ALL SELECT date, 'payment', id, currency_id, sender_id, receiver_id, amount FROM payments WHERE type = 'invoice'
),
sides AS (
  SELECT sent_by AS own_id, sent_to AS partner_id, * EXCLUDE (amount), round(amount, 2)::DECIMAL(38, 2) AS amount FROM documents
  UNION ALL SELECT sent_to, sent_by, * EXCLUDE (amount), -round(amount, 2)::DECIMAL(38, 2) FROM documents
)
SELECT own_id, partner_id, currency_id, date, document, id, amount,
       sum(amount) OVER (PARTITION BY own_id, partner_id, currency_id ORDER BY date, document, id ROWS UNBOUNDED PRECEDING) AS balance
FROM sides
WHERE date IS NOT NULL AND amount IS NOT NULL AND own_id <> partner_id AND own_id IN (SELECT id FROM trade_subjects WHERE me)
"""
