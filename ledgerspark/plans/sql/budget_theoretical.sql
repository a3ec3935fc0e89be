-- Theoretical amount per budget line at 2023-07-15 12:00.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT id, CAST(CASE WHEN paid_date IS NOT NULL THEN (CASE WHEN date_to <= paid_date THEN 0 ELSE planned_amount END)
     WHEN CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) < (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT)) THEN 0
     WHEN CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) < (CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) AND (CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) > (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT)) THEN CAST(CAST(sign((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST((CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) * ((abs((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST((CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) * 2 + CAST(((CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT)) // (2 * CAST(((CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
     ELSE planned_amount END AS DECIMAL(18,2)) AS theoretical FROM budget_lines
