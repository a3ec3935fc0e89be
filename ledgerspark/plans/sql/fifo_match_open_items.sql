-- Oldest-first matching of open receivable debits and credits per partner, brute force.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type = 'receivable' AND ml.parent_state = 'posted' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m FROM partial_reconciles UNION ALL SELECT credit_move_id, amount FROM partial_reconciles),
mm AS (SELECT lid, SUM(m) AS m FROM me GROUP BY lid),
it AS (SELECT rl.id, rl.company_id, rl.account_id, rl.partner_id, rl.date, rl.balance + COALESCE(mm.m, 0) AS r
       FROM rl LEFT JOIN mm ON mm.lid = rl.id),
d AS (SELECT *, SUM(r) OVER (PARTITION BY company_id, account_id, partner_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS e,
             r AS sz FROM it WHERE r > 0),
c AS (SELECT *, SUM(-r) OVER (PARTITION BY company_id, account_id, partner_id ORDER BY date, id ROWS UNBOUNDED PRECEDING) AS e,
             -r AS sz FROM it WHERE r < 0)
SELECT d.id AS debit_move_id, c.id AS credit_move_id,
       CAST(least(d.e, c.e) - greatest(d.e - d.sz, c.e - c.sz) AS DECIMAL(18,2)) AS amount
FROM d JOIN c ON d.company_id = c.company_id AND d.account_id = c.account_id AND d.partner_id = c.partner_id
WHERE least(d.e, c.e) > greatest(d.e - d.sz, c.e - c.sz)
