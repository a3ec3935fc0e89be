-- Debit, credit, balance per company, journal, account, year and month.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT company_id, journal_id, account_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30' GROUP BY ALL
