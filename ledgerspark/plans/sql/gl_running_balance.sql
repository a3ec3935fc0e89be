-- Period lines with a running balance per account seeded with its opening balance.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.id, ml.account_id, ml.date, ml.balance FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30' AND (a.include_initial_balance OR ml.date >= DATE '2023-01-01')),
init AS (SELECT account_id, SUM(balance) AS ib FROM l WHERE date < DATE '2023-04-01' GROUP BY account_id)
SELECT l.id, l.account_id, l.date, l.balance,
       CAST(COALESCE(i.ib, 0) + SUM(l.balance) OVER (PARTITION BY l.account_id ORDER BY l.date, l.id ROWS UNBOUNDED PRECEDING) AS DECIMAL(18,2)) AS running_balance
FROM l LEFT JOIN init i ON i.account_id = l.account_id WHERE l.date >= DATE '2023-04-01'
