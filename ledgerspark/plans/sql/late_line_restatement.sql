-- Monthly account totals changed by lines created after 2024-01-01 but dated before it.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT * FROM ml WHERE parent_state = 'posted'),
g AS (SELECT company_id, account_id, CAST(date_trunc('month', date) AS DATE) AS month,
             CAST(COALESCE(SUM(balance) FILTER (WHERE create_date < TIMESTAMP '2024-01-01 00:00:00'), 0) AS DECIMAL(18,2)) AS reported_balance,
             CAST(SUM(balance) AS DECIMAL(18,2)) AS restated_balance,
             COUNT(*) FILTER (WHERE create_date >= TIMESTAMP '2024-01-01 00:00:00' AND date < DATE '2024-01-01') AS late_lines
      FROM l GROUP BY ALL)
SELECT company_id, account_id, month, reported_balance, restated_balance,
       CAST(restated_balance - reported_balance AS DECIMAL(18,2)) AS delta, late_lines FROM g WHERE late_lines > 0
