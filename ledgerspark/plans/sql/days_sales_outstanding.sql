-- Days sales outstanding per company at every month end of 2021-2024, brute force.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
snaps AS (SELECT CAST(last_day(CAST(m AS DATE)) AS DATE) AS d
          FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m)),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type = 'receivable' AND ml.parent_state = 'posted' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m, max_date FROM partial_reconciles
       UNION ALL SELECT credit_move_id, amount, max_date FROM partial_reconciles),
items AS (SELECT s.d, rl.id, rl.company_id, rl.balance FROM rl JOIN snaps s ON rl.date <= s.d),
mm AS (SELECT s.d, me.lid, SUM(me.m) AS m FROM me JOIN snaps s ON me.max_date <= s.d GROUP BY s.d, me.lid),
res AS (SELECT i.company_id, i.d, i.balance + COALESCE(mm.m, 0) AS residual
        FROM items i LEFT JOIN mm ON mm.lid = i.id AND mm.d = i.d),
op AS (SELECT company_id, d AS as_of, SUM(residual) AS o FROM res WHERE residual <> 0 GROUP BY company_id, d),
sales AS (SELECT l.company_id, CAST(last_day(l.date) AS DATE) AS as_of, SUM(l.debit) AS s
          FROM ml l JOIN accounts a ON a.id = l.account_id JOIN moves mv ON mv.id = l.move_id
          WHERE a.internal_type = 'receivable' AND l.parent_state = 'posted' AND l.debit > 0
            AND mv.move_type = 'out_invoice' AND l.date <= DATE '2024-12-31'
          GROUP BY l.company_id, CAST(last_day(l.date) AS DATE)),
j AS (SELECT COALESCE(op.company_id, sales.company_id) AS company_id, COALESCE(op.as_of, sales.as_of) AS as_of,
             COALESCE(op.o, 0) AS o, COALESCE(sales.s, 0) AS s
      FROM op FULL JOIN sales ON op.company_id = sales.company_id AND op.as_of = sales.as_of)
SELECT company_id, as_of, CAST(o AS DECIMAL(18,2)) AS open_receivables, CAST(s AS DECIMAL(18,2)) AS credit_sales,
       CASE WHEN s <> 0 THEN CAST(o AS DOUBLE) / CAST(s AS DOUBLE) * day(as_of) END AS dso
FROM j WHERE as_of >= DATE '2021-01-01'
