-- Aged receivables per partner in six buckets.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
rl AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
       WHERE a.internal_type IN ('receivable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30' AND ml.partner_id IS NOT NULL),
me AS (SELECT debit_move_id AS lid, -amount AS m FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'
       UNION ALL SELECT credit_move_id, amount FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
mm AS (SELECT lid, SUM(m) AS m FROM me GROUP BY lid),
res AS (SELECT rl.*, CAST(rl.balance + COALESCE(mm.m, 0) AS DECIMAL(18,2)) AS residual FROM rl LEFT JOIN mm ON mm.lid = rl.id),
rt AS (SELECT currency_id, company_id, arg_max(rate, name) AS rate FROM currency_rates
       WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY currency_id, company_id),
fl AS (SELECT * FROM rl WHERE currency_id <> company_currency_id AND amount_currency IS NOT NULL),
fe AS (SELECT debit_move_id AS lid, debit_currency_id AS cur, -debit_amount_currency AS amt FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'
       UNION ALL SELECT credit_move_id, credit_currency_id, credit_amount_currency FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
fa AS (SELECT fl.id, bool_and(fe.cur IS NULL OR fe.cur = fl.currency_id) AS same,
              CAST(fl.amount_currency + COALESCE(SUM(fe.amt), 0) AS DECIMAL(18,2)) AS rc
       FROM fl LEFT JOIN fe ON fe.lid = fl.id GROUP BY fl.id, fl.amount_currency),
fx AS (SELECT fl.id, CAST(CAST(sign((CAST(CAST(fa.rc AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(1 AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(fa.rc AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(1 AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(r.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(r.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS fres
       FROM fl JOIN fa ON fa.id = fl.id AND fa.same
       LEFT JOIN rt r ON r.currency_id = fl.currency_id AND r.company_id = fl.company_id),
it AS (SELECT res.partner_id, COALESCE(fx.fres, res.residual) AS amount,
              datediff('day', COALESCE(res.date_maturity, res.date), DATE '2023-09-30') AS days
       FROM res LEFT JOIN fx ON fx.id = res.id WHERE COALESCE(fx.fres, res.residual) <> 0),
b AS (SELECT partner_id, amount, CASE WHEN days <= 0 THEN 0 WHEN days <= 30 THEN 1 WHEN days <= 60 THEN 2 WHEN days <= 90 THEN 3 WHEN days <= 120 THEN 4 ELSE 5 END AS bucket FROM it)
SELECT partner_id,
  CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 0), 0) AS DECIMAL(18,2)) AS period0, CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 1), 0) AS DECIMAL(18,2)) AS period1,
  CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 2), 0) AS DECIMAL(18,2)) AS period2, CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 3), 0) AS DECIMAL(18,2)) AS period3,
  CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 4), 0) AS DECIMAL(18,2)) AS period4, CAST(COALESCE(SUM(amount) FILTER (WHERE bucket = 5), 0) AS DECIMAL(18,2)) AS period5,
  CAST(SUM(amount) AS DECIMAL(18,2)) AS total
FROM b GROUP BY partner_id
