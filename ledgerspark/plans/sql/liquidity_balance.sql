-- Opening and closing balance of each liquidity account.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
liq AS (SELECT DISTINCT account_id FROM (
          SELECT unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')) WHERE account_id IS NOT NULL),
s AS (SELECT account_id, SUM(balance) FILTER (WHERE date < DATE '2023-04-01') AS o, SUM(balance) AS c FROM ml
      WHERE parent_state = 'posted' AND date <= DATE '2023-09-30' AND account_id IN (SELECT account_id FROM liq) GROUP BY account_id)
SELECT liq.account_id, CAST(COALESCE(s.o, 0) AS DECIMAL(18,2)) AS opening, CAST(COALESCE(s.c, 0) AS DECIMAL(18,2)) AS closing FROM liq LEFT JOIN s ON s.account_id = liq.account_id
