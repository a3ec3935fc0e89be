-- Closing balance per company, branch, unit and account at the end of 2023.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT l.company_id, l.branch_id, l.operating_unit_id, l.account_id,
       CAST(SUM(l.debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(l.credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(l.balance) AS DECIMAL(18,2)) AS balance
FROM ml l JOIN accounts a ON a.id = l.account_id
WHERE l.parent_state = 'posted' AND l.date <= DATE '2023-12-31'
  AND (l.date >= DATE '2023-01-01' OR a.include_initial_balance)
  AND l.branch_id IS NOT NULL AND l.operating_unit_id IS NOT NULL
GROUP BY l.company_id, l.branch_id, l.operating_unit_id, l.account_id
