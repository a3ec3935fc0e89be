-- Open receivable residuals with days overdue and bucket.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type IN ('receivable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'
       UNION ALL SELECT credit_move_id, amount FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
mm AS (SELECT lid, SUM(m) AS m FROM me GROUP BY lid),
res AS (SELECT rl.*, CAST(rl.balance + COALESCE(mm.m, 0) AS DECIMAL(18,2)) AS residual FROM rl LEFT JOIN mm ON mm.lid = rl.id),
it AS (SELECT id, partner_id, CAST(datediff('day', COALESCE(date_maturity, date), DATE '2023-09-30') AS INTEGER) AS days, residual
       FROM res WHERE residual <> 0)
SELECT id, partner_id, days, CASE WHEN days <= 0 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2 WHEN days <= 90 THEN 3 WHEN days <= 120 THEN 4 ELSE 5 END AS bucket, residual AS amount, 'normal' AS trust FROM it
