-- Monthly income, expense and result per company, branch and unit.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT l.company_id, CAST(date_trunc('month', l.date) AS DATE) AS month, l.branch_id, l.operating_unit_id,
       CAST(COALESCE(SUM(-l.balance) FILTER (WHERE a.internal_group = 'income'), 0) AS DECIMAL(18,2)) AS income,
       CAST(COALESCE(SUM(l.balance) FILTER (WHERE a.internal_group = 'expense'), 0) AS DECIMAL(18,2)) AS expense,
       CAST(COALESCE(SUM(-l.balance) FILTER (WHERE a.internal_group = 'income'), 0) - COALESCE(SUM(l.balance) FILTER (WHERE a.internal_group = 'expense'), 0) AS DECIMAL(18,2)) AS result
FROM ml l JOIN accounts a ON a.id = l.account_id
WHERE l.parent_state = 'posted' AND a.internal_group IN ('income', 'expense')
GROUP BY ALL
