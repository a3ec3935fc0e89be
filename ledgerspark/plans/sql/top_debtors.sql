-- Top 20 partners by open receivable per company.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type IN ('receivable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'
       UNION ALL SELECT credit_move_id, amount FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
mm AS (SELECT lid, SUM(m) AS m FROM me GROUP BY lid),
res AS (SELECT rl.*, CAST(rl.balance + COALESCE(mm.m, 0) AS DECIMAL(18,2)) AS residual FROM rl LEFT JOIN mm ON mm.lid = rl.id),
per AS (SELECT company_id, partner_id, CAST(SUM(residual) AS DECIMAL(18,2)) AS open FROM res GROUP BY company_id, partner_id),
rk AS (SELECT *, CAST(row_number() OVER (PARTITION BY company_id ORDER BY open DESC, partner_id) AS INTEGER) AS rank
       FROM per WHERE open > 0)
SELECT company_id, partner_id, open, rank FROM rk WHERE rank <= 20
