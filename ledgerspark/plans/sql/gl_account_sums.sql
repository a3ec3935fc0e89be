-- Closing general-ledger figures per account up to the period end.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT l.account_id, max(l.date) AS max_date, CAST(SUM(COALESCE(l.amount_currency, 0)) AS DECIMAL(18,2)) AS amount_currency, CAST(SUM(l.debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(l.credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(l.balance) AS DECIMAL(18,2)) AS balance
FROM ml l JOIN accounts a ON a.id = l.account_id
WHERE l.parent_state = 'posted' AND l.date <= DATE '2023-09-30' AND (a.include_initial_balance OR l.date >= DATE '2023-01-01')
GROUP BY l.account_id
