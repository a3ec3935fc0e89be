-- Partner ledger summary including partnerless matches.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE a.internal_type IN ('receivable', 'payable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30'),
free AS (SELECT ml.id FROM ml JOIN accounts a ON a.id = ml.account_id
         WHERE ml.partner_id IS NULL AND ml.parent_state = 'posted' AND a.internal_type IN ('receivable', 'payable')),
p AS (SELECT * FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
mt AS (
  SELECT p.id AS partial_id, o.partner_id, p.debit_move_id AS line_id, p.max_date AS date, p.amount AS a, o.balance AS b
  FROM p JOIN free f ON f.id = p.debit_move_id JOIN ml o ON o.id = p.credit_move_id WHERE o.partner_id IS NOT NULL
  UNION ALL
  SELECT p.id, o.partner_id, p.credit_move_id, p.max_date, p.amount, o.balance
  FROM p JOIN free f ON f.id = p.credit_move_id JOIN ml o ON o.id = p.debit_move_id WHERE o.partner_id IS NOT NULL),
mrows AS (SELECT partial_id, partner_id, line_id, date,
                 CAST(CASE WHEN b > 0 THEN 0 ELSE a END AS DECIMAL(18,2)) AS debit, CAST(CASE WHEN b < 0 THEN 0 ELSE a END AS DECIMAL(18,2)) AS credit,
                 CAST(CASE WHEN b > 0 THEN -a ELSE a END AS DECIMAL(18,2)) AS balance FROM mt),
allrows AS (SELECT partner_id, date, debit, credit, balance FROM l
            UNION ALL SELECT partner_id, date, debit, credit, balance FROM mrows)
SELECT partner_id, CAST(COALESCE(SUM(balance) FILTER (WHERE date < DATE '2023-04-01'), 0) AS DECIMAL(18,2)) AS initial_balance,
       CAST(COALESCE(SUM(debit) FILTER (WHERE date >= DATE '2023-04-01'), 0) AS DECIMAL(18,2)) AS debit, CAST(COALESCE(SUM(credit) FILTER (WHERE date >= DATE '2023-04-01'), 0) AS DECIMAL(18,2)) AS credit,
       CAST(COALESCE(SUM(balance) FILTER (WHERE date >= DATE '2023-04-01'), 0) AS DECIMAL(18,2)) AS balance,
       CAST(COALESCE(SUM(balance) FILTER (WHERE date < DATE '2023-04-01'), 0) + COALESCE(SUM(balance) FILTER (WHERE date >= DATE '2023-04-01'), 0) AS DECIMAL(18,2)) AS ending_balance
FROM allrows GROUP BY partner_id
