-- Trial balance of every account with an unaffected-earnings row per company.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.*, a.include_initial_balance AS carry FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30'),
acc AS (SELECT company_id, account_id,
               SUM(balance) FILTER (WHERE date < DATE '2023-04-01') AS ib, SUM(debit) FILTER (WHERE date >= DATE '2023-04-01') AS d,
               SUM(credit) FILTER (WHERE date >= DATE '2023-04-01') AS c, SUM(balance) FILTER (WHERE date >= DATE '2023-04-01') AS b,
               SUM(COALESCE(amount_currency, 0)) FILTER (WHERE date >= DATE '2023-04-01') AS ac
        FROM l WHERE carry OR date >= DATE '2023-01-01' GROUP BY company_id, account_id),
ue AS (SELECT company_id, SUM(balance) AS ib FROM l WHERE NOT carry AND date < DATE '2023-01-01' GROUP BY company_id),
per AS (SELECT account_id, SUM(ib) AS ib, SUM(d) AS d, SUM(c) AS c FROM acc GROUP BY account_id)
SELECT a.company_id, a.id AS account_id, CAST(COALESCE(p.ib, 0) AS DECIMAL(18,2)) AS initial_balance, CAST(COALESCE(p.d, 0) AS DECIMAL(18,2)) AS debit,
       CAST(COALESCE(p.c, 0) AS DECIMAL(18,2)) AS credit, CAST(COALESCE(p.ib, 0) + COALESCE(p.d, 0) - COALESCE(p.c, 0) AS DECIMAL(18,2)) AS closing_balance
FROM accounts a LEFT JOIN per p ON p.account_id = a.id
UNION ALL
SELECT company_id, NULL, CAST(COALESCE(ib, 0) AS DECIMAL(18,2)), 0, 0, CAST(COALESCE(ib, 0) AS DECIMAL(18,2)) FROM ue
