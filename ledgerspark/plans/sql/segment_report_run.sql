-- Trial balance of all companies per branch and unit, in currency 2 at the rates of the period's end.
-- Amounts are converted in whole numbers: cents times rates of eight decimals.
WITH ml AS (SELECT DISTINCT id, company_id, branch_id, operating_unit_id, account_id, date, company_currency_id, debit, credit FROM move_lines
            WHERE parent_state = 'posted' AND date <= DATE '2023-09-30'),
r AS (SELECT company_id, currency_id, CAST(CAST(ARG_MAX(rate, name) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS rate FROM currency_rates
      WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY ALL),
c AS (SELECT ml.*, COALESCE(t.rate, 100000000) AS num, COALESCE(o.rate, 100000000) AS den FROM ml
      LEFT JOIN r t ON t.company_id = ml.company_id AND t.currency_id = 2
      LEFT JOIN r o ON o.company_id = ml.company_id AND o.currency_id = ml.company_currency_id
      WHERE ml.branch_id IN (SELECT id FROM branches) AND ml.operating_unit_id IN (SELECT id FROM operating_units)),
x AS (SELECT *, CAST((2 * CAST(debit * 100 AS HUGEINT) * num + den) // (2 * den) AS DECIMAL(18,2)) / 100 AS d,
             CAST((2 * CAST(credit * 100 AS HUGEINT) * num + den) // (2 * den) AS DECIMAL(18,2)) / 100 AS k FROM c),
y AS (SELECT x.company_id, branch_id, operating_unit_id, date < DATE '2023-04-01' AS early, d, k,
             CASE WHEN a.include_initial_balance OR date >= DATE '2023-01-01' THEN account_id END AS account_id
      FROM x JOIN accounts a ON a.id = x.account_id)
SELECT company_id, branch_id, operating_unit_id, account_id,
       CAST(SUM(CASE WHEN early THEN d - k ELSE 0 END) AS DECIMAL(18,2)) AS initial_balance,
       CAST(SUM(CASE WHEN early THEN 0 ELSE d END) AS DECIMAL(18,2)) AS debit,
       CAST(SUM(CASE WHEN early THEN 0 ELSE k END) AS DECIMAL(18,2)) AS credit,
       CAST(SUM(d - k) AS DECIMAL(18,2)) AS closing_balance
FROM y GROUP BY ALL
