-- Lines open at the report date with their last match date.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
e AS (SELECT debit_move_id AS lid, max_date FROM partial_reconciles UNION ALL SELECT credit_move_id, max_date FROM partial_reconciles),
lm AS (SELECT lid, max(max_date) AS last_match_date FROM e GROUP BY lid)
SELECT DISTINCT l.id, lm.last_match_date FROM ml l LEFT JOIN lm ON lm.lid = l.id
WHERE NOT l.reconciled OR lm.last_match_date > DATE '2023-09-30'
