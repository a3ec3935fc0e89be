-- Page of general-ledger detail lines of accounts 101, 119 and 123 in the period.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT id, date, move_name, account_id, journal_id, partner_id, name, debit, credit, balance, amount_currency,
       matching_number
FROM ml WHERE parent_state = 'posted' AND account_id IN (101, 119, 123) AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
ORDER BY date, id LIMIT 1000 OFFSET 50
