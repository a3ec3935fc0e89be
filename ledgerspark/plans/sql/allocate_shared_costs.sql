-- Results per month and unit; integers of cents keep the shares exact.
WITH ml AS (SELECT DISTINCT l.id, l.company_id, l.operating_unit_id AS u, CAST(date_trunc('month', l.date) AS DATE) AS month, l.balance, a.internal_group AS g
            FROM move_lines l JOIN accounts a ON a.id = l.account_id WHERE l.parent_state = 'posted' AND a.internal_group IN ('income', 'expense')),
r AS (SELECT company_id, month, u, CAST(COALESCE(SUM(-balance) FILTER (g = 'income'), 0) * 100 AS HUGEINT) AS i,
             CAST(COALESCE(SUM(balance) FILTER (g = 'expense'), 0) * 100 AS HUGEINT) AS c FROM ml GROUP BY ALL),
b AS (SELECT r.*, COALESCE((SELECT c FROM r p WHERE p.company_id = r.company_id AND p.month = r.month AND p.u IS NULL), 0) AS pool,
             COALESCE((SELECT SUM(i) FROM r o WHERE o.company_id = r.company_id AND o.month = r.month AND o.u IS NOT NULL AND o.i > 0), 0) AS total,
             COALESCE((SELECT SUM(i) FROM r o WHERE o.company_id = r.company_id AND o.month = r.month AND o.u < r.u AND o.i > 0), 0) AS before
      FROM r),
s AS (SELECT *, CASE WHEN total = 0 THEN 0 WHEN u IS NULL THEN -pool WHEN i <= 0 THEN 0
                     ELSE sign(pool) * ((2 * abs(pool) * (before + i) + total) // (2 * total) - (2 * abs(pool) * before + total) // (2 * total)) END AS x
      FROM b)
SELECT company_id, month, u AS operating_unit_id, CAST(CAST(i AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS income,
       CAST(CAST(c AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS own_cost, CAST(CAST(x AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS shared_cost,
       CAST(CAST(i - c - x AS DECIMAL(20,0)) * 0.01 AS DECIMAL(18,2)) AS result
FROM s
