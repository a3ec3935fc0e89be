-- Opening, movement and closing per account, with unaffected earnings per company.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.*, a.include_initial_balance AS carry FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30'),
acc AS (SELECT company_id, account_id,
               SUM(balance) FILTER (WHERE date < DATE '2023-04-01') AS ib, SUM(debit) FILTER (WHERE date >= DATE '2023-04-01') AS d,
               SUM(credit) FILTER (WHERE date >= DATE '2023-04-01') AS c, SUM(balance) FILTER (WHERE date >= DATE '2023-04-01') AS b,
               SUM(COALESCE(amount_currency, 0)) FILTER (WHERE date >= DATE '2023-04-01') AS ac
        FROM l WHERE carry OR date >= DATE '2023-01-01' GROUP BY company_id, account_id),
ue AS (SELECT company_id, SUM(balance) AS ib FROM l WHERE NOT carry AND date < DATE '2023-01-01' GROUP BY company_id)
SELECT company_id, account_id, CAST(COALESCE(ib, 0) AS DECIMAL(18,2)) AS initial_balance, CAST(COALESCE(d, 0) AS DECIMAL(18,2)) AS debit, CAST(COALESCE(c, 0) AS DECIMAL(18,2)) AS credit,
       CAST(COALESCE(b, 0) AS DECIMAL(18,2)) AS balance, CAST(COALESCE(ib, 0) + COALESCE(b, 0) AS DECIMAL(18,2)) AS closing_balance, CAST(COALESCE(ac, 0) AS DECIMAL(18,2)) AS amount_currency
FROM acc
UNION ALL
SELECT company_id, NULL, CAST(COALESCE(ib, 0) AS DECIMAL(18,2)), 0, 0, 0, CAST(COALESCE(ib, 0) AS DECIMAL(18,2)), 0 FROM ue
