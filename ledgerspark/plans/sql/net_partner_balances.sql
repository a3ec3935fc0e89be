-- Receivables and payables of the same partner, offset as of 30 September 2023.
WITH p AS (SELECT * FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
m AS (SELECT id, SUM(a) AS a FROM (SELECT debit_move_id AS id, -amount AS a FROM p UNION ALL SELECT credit_move_id, amount FROM p) GROUP BY id),
items AS (SELECT DISTINCT l.company_id, l.partner_id, l.id, l.account_id, internal_type AS t, COALESCE(date_maturity, date) AS due, balance + COALESCE(a, 0) AS r
          FROM move_lines l JOIN accounts ON accounts.id = l.account_id LEFT JOIN m ON m.id = l.id
          WHERE parent_state = 'posted' AND date <= DATE '2023-09-30' AND partner_id IS NOT NULL AND internal_type IN ('receivable', 'payable')),
n AS (SELECT company_id, partner_id, LEAST(SUM(r) FILTER (t = 'receivable'), -SUM(r) FILTER (t = 'payable')) AS n,
             SUM(r) FILTER (t = 'receivable') > 0 AND SUM(r) FILTER (t = 'payable') < 0 AS mutual FROM items GROUP BY ALL),
g AS (SELECT items.*, n, abs(r) AS s,
             COALESCE(SUM(abs(r)) OVER (PARTITION BY company_id, partner_id, t ORDER BY due, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS used
      FROM items JOIN n USING (company_id, partner_id) WHERE mutual AND CASE t WHEN 'receivable' THEN r > 0 ELSE r < 0 END)
SELECT company_id, partner_id, id AS line_id, account_id, CAST(r AS DECIMAL(18,2)) AS residual, CAST(LEAST(s, n - used) AS DECIMAL(18,2)) AS netted
FROM g WHERE used < n
