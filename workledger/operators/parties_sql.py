"""Reference SQL (DuckDB) for merged parties."""

PARTY_OF_EACH_RECORD = """
WITH RECURSIVE numbered AS (
  SELECT id, 'company' AS kind, translate(identification_number, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS number FROM trade_subjects
  UNION ALL
  SELECT id, 'vat', translate(vat, 'abcdefghijklmnopqrstuvwxyz ', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') FROM trade_subjects
),
linked AS (
  SELECT DISTINCT a.id AS a, b.id AS b
  FROM numbered a JOIN numbered b ON a.kind = b.kind AND a.number = b.number AND a.number <> '' AND a.id <> b.id
),
reached AS (
  SELECT id, id AS other FROM trade_subjects
  UNION
  SELECT r.id, l.b FROM reached r JOIN linked l ON l.a = r.other
)
SELECT id, min(other) AS party_id FROM reached GROUP BY id
"""
