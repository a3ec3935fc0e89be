-- Paid share of entries settled by cash entries in the period.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
liq AS (SELECT DISTINCT account_id FROM (
          SELECT unnest([default_account_id, payment_debit_account_id, payment_credit_account_id]) AS account_id
          FROM journals WHERE type IN ('bank', 'cash')) WHERE account_id IS NOT NULL),
cash AS (SELECT DISTINCT move_id FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
         AND account_id IN (SELECT account_id FROM liq)),
pp AS (SELECT * FROM partial_reconciles WHERE max_date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'),
pl AS (SELECT * FROM ml WHERE parent_state = 'posted'),
c AS (SELECT pl.id FROM pl WHERE move_id IN (SELECT move_id FROM cash) AND account_id NOT IN (SELECT account_id FROM liq)),
views AS (SELECT credit_move_id AS c_id, debit_move_id AS x_id, amount AS r FROM pp
          UNION ALL SELECT debit_move_id, credit_move_id, -amount FROM pp),
rr AS (SELECT x.move_id AS e, x.account_id AS a, SUM(v.r) AS r
       FROM views v JOIN c ON c.id = v.c_id JOIN pl x ON x.id = v.x_id
       WHERE x.move_id NOT IN (SELECT move_id FROM cash) GROUP BY x.move_id, x.account_id),
tt AS (SELECT move_id AS e, account_id AS a, SUM(balance) AS t FROM pl WHERE move_id IN (SELECT e FROM rr) GROUP BY ALL),
ratio AS (SELECT rr.e, CAST(SUM(rr.r) AS DECIMAL(18,2)) AS sum_r, CAST(COALESCE(SUM(tt.t), 0) AS DECIMAL(18,2)) AS sum_t
          FROM rr LEFT JOIN tt ON tt.e = rr.e AND tt.a = rr.a GROUP BY rr.e),
q AS (SELECT e, sum_r, sum_t, CAST(sum_r * 100 AS HUGEINT) * CAST(1000000000000000000 AS HUGEINT) AS num,
             CAST(sum_t * 100 AS HUGEINT) AS den FROM ratio),
r18 AS (SELECT e, sum_r, sum_t, den,
               sign(num) * sign(den) * ((abs(num) * 2 + abs(den)) // (2 * abs(den))) AS units FROM q WHERE den <> 0)
SELECT q.e AS move_id, q.sum_r, q.sum_t,
       CAST((CASE WHEN r18.units < 0 THEN '-' ELSE '' END) || CAST(abs(r18.units) // CAST(1000000000000000000 AS HUGEINT) AS VARCHAR)
            || '.' || lpad(CAST(abs(r18.units) % CAST(1000000000000000000 AS HUGEINT) AS VARCHAR), 18, '0') AS DECIMAL(38,18)) AS ratio
FROM q LEFT JOIN r18 ON r18.e = q.e
