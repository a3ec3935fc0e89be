-- Cash per company and week from 30 September 2023 on.
WITH ml AS (SELECT DISTINCT id, company_id, account_id, date, date_maturity, balance FROM move_lines
            WHERE parent_state = 'posted' AND date <= DATE '2023-09-30'),
named AS (SELECT company_id, unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')),
cash AS (SELECT company_id, SUM(balance) AS cash FROM ml WHERE (company_id, account_id) IN (SELECT company_id, account_id FROM named WHERE account_id IS NOT NULL)
         GROUP BY company_id),
p AS (SELECT * FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
matched AS (SELECT id, SUM(a) AS a FROM (SELECT debit_move_id AS id, -amount AS a FROM p UNION ALL SELECT credit_move_id, amount FROM p) GROUP BY id),
items AS (SELECT ml.company_id, date_trunc('week', greatest(COALESCE(date_maturity, date), DATE '2023-09-30')) AS w, balance + COALESCE(a, 0) AS r
          FROM ml JOIN accounts ON accounts.id = ml.account_id LEFT JOIN matched ON matched.id = ml.id
          WHERE internal_type IN ('receivable', 'payable')
          UNION ALL SELECT id, DATE '2023-09-25', NULL FROM companies),
weeks AS (SELECT company_id, w, COALESCE(SUM(r) FILTER (r > 0), 0) AS i, COALESCE(-SUM(r) FILTER (r < 0), 0) AS o
          FROM items WHERE r IS DISTINCT FROM 0 GROUP BY ALL)
SELECT company_id, CAST(w AS DATE) AS week_start, CAST(i AS DECIMAL(18,2)) AS inflow, CAST(o AS DECIMAL(18,2)) AS outflow,
       CAST(COALESCE(cash, 0) + SUM(i - o) OVER (PARTITION BY company_id ORDER BY w) AS DECIMAL(18,2)) AS closing_cash
FROM weeks LEFT JOIN cash USING (company_id)
