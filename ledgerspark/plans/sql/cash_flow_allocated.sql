-- Cash flow of settled entries spread by paid ratio, per account.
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
terms AS (
  SELECT tt.a AS account_id,
         CASE WHEN q.sum_t <> 0 AND rr.r IS NULL THEN
                sign(CAST(tt.t * 100 AS HUGEINT) * CAST(q.sum_r * 100 AS HUGEINT)) * sign(CAST(q.sum_t * 100 AS HUGEINT))
                * ((abs(CAST(tt.t * 100 AS HUGEINT) * CAST(q.sum_r * 100 AS HUGEINT) * CAST(10000000000 AS HUGEINT)) * 2
                    + abs(CAST(q.sum_t * 100 AS HUGEINT))) // (2 * abs(CAST(q.sum_t * 100 AS HUGEINT))))
              WHEN q.sum_t = 0 AND rr.r IS NOT NULL THEN -CAST(rr.r * 100 AS HUGEINT) * CAST(10000000000 AS HUGEINT) END AS v
  FROM tt JOIN ratio q ON q.e = tt.e LEFT JOIN rr ON rr.e = tt.e AND rr.a = tt.a),
tot AS (SELECT account_id, SUM(v) AS v FROM terms WHERE v IS NOT NULL GROUP BY account_id)
SELECT account_id,
       CAST(CAST(sign(v) * ((abs(v) * 2 + CAST(10000000000 AS HUGEINT)) // CAST(20000000000 AS HUGEINT)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS amount
FROM tot
