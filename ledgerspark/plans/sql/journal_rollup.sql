-- Consolidated-journal subtotals per company at four levels.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
c AS (SELECT company_id, journal_id, account_id, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
             debit, credit, balance FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30')
SELECT CASE GROUPING(company_id, journal_id, account_id, year, month)
         WHEN 0 THEN 'journal_account_month' WHEN 3 THEN 'journal_account' WHEN 7 THEN 'journal' WHEN 12 THEN 'month' END AS level,
       company_id, journal_id, account_id, year, month,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM c GROUP BY GROUPING SETS ((company_id, journal_id, account_id, year, month), (company_id, journal_id, account_id),
                               (company_id, journal_id), (company_id, year, month))
