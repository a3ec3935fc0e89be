-- Liquidity accounts of the cash and bank journals.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
liq AS (SELECT DISTINCT account_id FROM (
          SELECT unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')) WHERE account_id IS NOT NULL)
SELECT account_id FROM liq
