-- Receivable ageing at every month end from January 2021 to December 2024, brute force.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
snaps AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
          FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type = 'receivable' AND ml.parent_state = 'posted' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m, max_date FROM partial_reconciles
       UNION ALL SELECT credit_move_id, amount, max_date FROM partial_reconciles),
items AS (SELECT s.d, rl.id, rl.company_id, COALESCE(rl.date_maturity, rl.date) AS due, rl.balance
          FROM rl JOIN snaps s ON rl.date <= s.d),
mm AS (SELECT s.d, me.lid, SUM(me.m) AS m FROM me JOIN snaps s ON me.max_date <= s.d GROUP BY s.d, me.lid),
res AS (SELECT i.company_id, i.d, datediff('day', i.due, i.d) AS days, i.balance + COALESCE(mm.m, 0) AS residual
        FROM items i LEFT JOIN mm ON mm.lid = i.id AND mm.d = i.d)
SELECT company_id, d AS as_of, CASE WHEN days <= 0 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2 WHEN days <= 90 THEN 3 WHEN days <= 120 THEN 4 ELSE 5 END AS bucket, CAST(SUM(residual) AS DECIMAL(18,2)) AS amount, COUNT(*) AS item_count
FROM res WHERE residual <> 0 GROUP BY ALL
