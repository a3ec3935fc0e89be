-- Per non-cancelled budget line: planned, actual, theoretical at 2023-07-15 12:00 and achievement.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
al AS (SELECT DISTINCT * FROM analytic_lines),
bl AS (SELECT * FROM budget_lines WHERE budget_state <> 'cancel'),
hit AS (SELECT b.id, SUM(al.amount) AS s FROM bl b JOIN al ON al.account_id = b.analytic_account_id
        AND list_contains(b.position_account_ids, al.general_account_id) AND al.date BETWEEN b.date_from AND b.date_to
        GROUP BY b.id),
x AS (SELECT b.id, b.budget_id, b.planned_amount, CAST(COALESCE(hit.s, 0) AS DECIMAL(18,2)) AS actual, CAST(CASE WHEN paid_date IS NOT NULL THEN (CASE WHEN date_to <= paid_date THEN 0 ELSE planned_amount END)
     WHEN CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) < (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT)) THEN 0
     WHEN CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) < (CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) AND (CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) > (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT)) THEN CAST(CAST(sign((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST((CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) * ((abs((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST((CAST(epoch(TIMESTAMP '2023-07-15 12:00:00') AS BIGINT) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) * 2 + CAST(((CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT)) // (2 * CAST(((CAST(epoch(CAST(date_to AS TIMESTAMP)) AS BIGINT)) - (CAST(epoch(CAST(date_from AS TIMESTAMP)) AS BIGINT))) AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2))
     ELSE planned_amount END AS DECIMAL(18,2)) AS theoretical
      FROM bl b LEFT JOIN hit ON hit.id = b.id)
SELECT id, budget_id, planned_amount, actual, theoretical,
       CASE WHEN theoretical = 0 THEN 0.0 ELSE 100.0 * CAST(actual AS DOUBLE) / CAST(theoretical AS DOUBLE) END AS percentage
FROM x
