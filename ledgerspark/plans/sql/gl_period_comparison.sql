-- General-ledger sums for three overlapping periods stacked long.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.date, ml.account_id, ml.company_id, ml.amount_currency, ml.debit, ml.credit, ml.balance,
             a.include_initial_balance AS carry
      FROM ml JOIN accounts a ON a.id = ml.account_id WHERE ml.parent_state = 'posted'),
p(n, df, dt, fy) AS (VALUES (0, DATE '2023-04-01', DATE '2023-09-30', DATE '2023-01-01'),
                            (1, DATE '2022-04-01', DATE '2022-09-30', DATE '2022-01-01'),
                            (2, DATE '2023-01-01', DATE '2023-06-30', DATE '2023-01-01')),
cells AS (
  SELECT 'sum' AS g, l.account_id AS k, p.n, l.* FROM l JOIN p ON (l.carry OR l.date >= p.fy) AND l.date <= p.dt
  UNION ALL
  SELECT 'initial_balance', l.account_id, p.n, l.* FROM l JOIN p ON (l.carry OR l.date >= p.fy) AND l.date < p.df
  UNION ALL
  SELECT 'unaffected_earnings', l.company_id, 2, l.* FROM l WHERE NOT l.carry AND l.date < DATE '2023-01-01')
SELECT g AS groupby, k AS key, CAST(n AS INTEGER) AS period_number, max(l.date) AS max_date, CAST(SUM(COALESCE(l.amount_currency, 0)) AS DECIMAL(18,2)) AS amount_currency, CAST(SUM(l.debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(l.credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(l.balance) AS DECIMAL(18,2)) AS balance
FROM cells l GROUP BY g, k, n
