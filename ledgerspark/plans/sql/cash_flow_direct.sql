-- Direct cash flow per non-liquidity account of cash entries.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
liq AS (SELECT DISTINCT account_id FROM (
          SELECT unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')) WHERE account_id IS NOT NULL),
cash AS (SELECT DISTINCT move_id FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
         AND account_id IN (SELECT account_id FROM liq)),
pp AS (SELECT * FROM partial_reconciles WHERE max_date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'),
pl AS (SELECT * FROM ml WHERE parent_state = 'posted'),
cl AS (SELECT pl.* FROM pl WHERE move_id IN (SELECT move_id FROM cash) AND account_id NOT IN (SELECT account_id FROM liq)),
pm AS (SELECT credit_move_id AS id, amount AS m FROM pp UNION ALL SELECT debit_move_id, -amount FROM pp),
pmm AS (SELECT id, SUM(m) AS m FROM pm GROUP BY id)
SELECT cl.account_id, CAST(SUM(cl.balance + COALESCE(pmm.m, 0)) AS DECIMAL(18,2)) AS amount
FROM cl LEFT JOIN pmm ON pmm.id = cl.id GROUP BY cl.account_id
