-- Theoretical amount per budget line for March to August 2023.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT id, CAST(CASE WHEN datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) >= 1 THEN CAST(CAST(sign((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) AS HUGEINT))) * ((abs((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) AS HUGEINT))) * 2 + CAST(datediff('day', date_from, date_to) AS HUGEINT)) // (2 * CAST(datediff('day', date_from, date_to) AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS DECIMAL(18,2)) AS theoretical FROM budget_lines
