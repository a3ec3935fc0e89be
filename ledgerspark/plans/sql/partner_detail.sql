-- Page of partner-ledger lines of four partners in the period.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE a.internal_type IN ('receivable', 'payable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30')
SELECT id, partner_id, date, move_name, account_id, journal_id, name, debit, credit, balance, matching_number
FROM l WHERE partner_id IN (500, 1000, 1002, 7) AND date >= DATE '2023-04-01'
ORDER BY date, id LIMIT 500 OFFSET 10
