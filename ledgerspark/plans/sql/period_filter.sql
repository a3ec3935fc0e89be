-- Line ids in carry mode for the period on the posting date.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT l.id, l.date AS used_date FROM ml l LEFT JOIN accounts a ON a.id = l.account_id
WHERE l.date <= DATE '2023-09-30' AND (l.date >= DATE '2023-04-01' OR COALESCE(a.include_initial_balance, false))
