-- Stored distinct lines per company and year.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT company_id, CAST(year(date) AS INTEGER) AS year, COUNT(DISTINCT id) AS lines,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM ml GROUP BY ALL
