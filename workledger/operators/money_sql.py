"""Reference SQL for the invoice and payment reports (DuckDB dialect), over
tables registered under their own names.  Tests compare each report with
the query here.
"""

_OWN = "(SELECT id FROM trade_subjects WHERE me)"

INVOICES_RECEIVED_BY_OWN_PARTIES = f"""
SELECT i.id, i.sequence_number, s.name AS supplier, i.generated_on, i.taxable_supply_date,
       i.total_corrected_base_amount AS base, i.total_corrected_vat AS vat,
       i.reverse_charge, i.note, cur.short_name AS currency
FROM invoices i
JOIN trade_subjects s ON s.id = i.supplier_id
JOIN currencies cur ON cur.id = i.currency_id
WHERE i.client_id IN {_OWN}
"""

INVOICES_ISSUED_BY_OWN_PARTIES_IN_CZK = f"""
SELECT i.id, i.sequence_number, s.name AS client, i.generated_on, i.taxable_supply_date,
       i.total_corrected_base_amount AS base, i.total_corrected_vat AS vat,
       i.reverse_charge, i.note, cur.short_name AS currency,
       coalesce(r.rate, 1.0) * i.total_corrected_base_amount AS base_in_czk,
       coalesce(r.rate, 1.0) * (i.total_corrected_base_amount + i.total_corrected_vat) AS total_in_czk
FROM invoices i
JOIN trade_subjects s ON s.id = i.client_id
JOIN currencies cur ON cur.id = i.currency_id
LEFT JOIN exchange_rates r ON r.id = i.exchange_rate_id
WHERE i.supplier_id IN {_OWN}
"""

# Each product enters the exact decimal sum through its shortest text form,
# and the sum becomes a double through its text form, which rounds correctly.
_ALLOCATED = """
(SELECT ip.payment_id,
        CAST(CAST(sum(CAST(CAST(coalesce(r.rate, 1.0) * ip.amount AS VARCHAR) AS DECIMAL(38, 18))) AS VARCHAR)
             AS DOUBLE) AS in_czk
 FROM invoice_payments ip LEFT JOIN exchange_rates r ON r.id = ip.exchange_rate_id
 GROUP BY ip.payment_id)
"""


def _payments(own_side: str, other_side: str, label: str) -> str:
    return f"""
SELECT p.id, p.date, s.name AS {label}, p.amount, cur.short_name AS currency, a.in_czk
FROM payments p
JOIN trade_subjects s ON s.id = p.{other_side}
JOIN currencies cur ON cur.id = p.currency_id
LEFT JOIN {_ALLOCATED} a ON a.payment_id = p.id
WHERE p.{own_side} IN {_OWN}
"""


PAYMENTS_RECEIVED_BY_OWN_PARTIES = _payments("receiver_id", "sender_id", "supplier")
PAYMENTS_SENT_BY_OWN_PARTIES = _payments("sender_id", "receiver_id", "client")
