-- Entries with a posted line on a liquidity account in the period.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
liq AS (SELECT DISTINCT account_id FROM (
          SELECT unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')) WHERE account_id IS NOT NULL),
cash AS (SELECT DISTINCT move_id FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
         AND account_id IN (SELECT account_id FROM liq)),
pp AS (SELECT * FROM partial_reconciles WHERE max_date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'),
pl AS (SELECT * FROM ml WHERE parent_state = 'posted')
SELECT move_id FROM cash
