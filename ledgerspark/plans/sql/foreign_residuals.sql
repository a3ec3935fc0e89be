-- Foreign-currency receivable residuals converted at the as-of rate.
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
       FROM fl LEFT JOIN fe ON fe.lid = fl.id GROUP BY fl.id, fl.amount_currency)
SELECT fl.id, fl.currency_id, fa.rc AS residual_currency,
       CAST(CAST(sign((CAST(CAST(fa.rc AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rk.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(fa.rc AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rk.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(rc_.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(rc_.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS residual
FROM fl JOIN fa ON fa.id = fl.id
LEFT JOIN rt rk ON rk.currency_id = fl.company_currency_id AND rk.company_id = fl.company_id
LEFT JOIN rt rc_ ON rc_.currency_id = fl.currency_id AND rc_.company_id = fl.company_id
WHERE fa.same AND fa.rc <> 0
