-- The lines that close income and expense accounts at the end of 2023.
WITH ml AS (SELECT DISTINCT l.id, l.company_id, l.branch_id, l.operating_unit_id, l.account_id, l.balance
            FROM move_lines l JOIN accounts a ON a.id = l.account_id
            WHERE l.parent_state = 'posted' AND l.date <= DATE '2023-12-31' AND NOT a.include_initial_balance),
s AS (SELECT company_id, branch_id, operating_unit_id, account_id, SUM(balance) AS s FROM ml GROUP BY ALL HAVING SUM(balance) <> 0),
t AS (SELECT company_id, branch_id, operating_unit_id, SUM(s) AS t FROM s GROUP BY ALL HAVING SUM(s) <> 0),
r AS (SELECT company_id, MIN(id) AS id FROM accounts WHERE code = '310000' GROUP BY company_id),
lines AS (SELECT s.company_id, branch_id, operating_unit_id, account_id, FALSE AS is_result, -s AS b FROM s JOIN r USING (company_id)
          UNION ALL SELECT t.company_id, branch_id, operating_unit_id, r.id, TRUE, t FROM t JOIN r USING (company_id))
SELECT company_id, branch_id, operating_unit_id, account_id, is_result, CAST(CASE WHEN b > 0 THEN b ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN b < 0 THEN -b ELSE 0 END AS DECIMAL(18,2)) AS credit
FROM lines
