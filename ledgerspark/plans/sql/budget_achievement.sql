-- Actual, theoretical and achievement per budget line for March to August 2023.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
al AS (SELECT DISTINCT * FROM analytic_lines),
hit AS (SELECT b.id, SUM(al.amount) AS s FROM budget_lines b JOIN al ON al.account_id = b.analytic_account_id
        AND list_contains(b.position_account_ids, al.general_account_id) AND al.date BETWEEN DATE '2023-03-01' AND DATE '2023-08-31'
        GROUP BY b.id),
x AS (SELECT b.id, CAST(COALESCE(hit.s, 0) AS DECIMAL(18,2)) AS actual, CAST(CASE WHEN datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) >= 1 THEN CAST(CAST(sign((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) AS HUGEINT))) * ((abs((CAST(CAST(planned_amount AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(datediff('day', greatest(DATE '2023-03-01', date_from), least(DATE '2023-08-31', date_to)) AS HUGEINT))) * 2 + CAST(datediff('day', date_from, date_to) AS HUGEINT)) // (2 * CAST(datediff('day', date_from, date_to) AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) ELSE 0 END AS DECIMAL(18,2)) AS theoretical
      FROM budget_lines b LEFT JOIN hit ON hit.id = b.id)
SELECT id, actual, theoretical,
       CASE WHEN theoretical = 0 THEN 0.0 ELSE 100.0 * CAST(actual AS DOUBLE) / CAST(theoretical AS DOUBLE) END AS percentage FROM x
