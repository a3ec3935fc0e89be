-- Posted totals per company, unit and account.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT company_id, operating_unit_id, account_id, COUNT(*) AS line_count,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM ml WHERE parent_state = 'posted' GROUP BY ALL
