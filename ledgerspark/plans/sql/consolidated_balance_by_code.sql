-- Consolidated balance per account code of company 1 and its subsidiaries.
WITH RECURSIVE ml AS (SELECT DISTINCT * FROM move_lines),
rt AS (SELECT currency_id, company_id, arg_max(rate, name) AS rate FROM currency_rates
       WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY currency_id, company_id),
grp(id) AS (SELECT 1 UNION SELECT c.id FROM companies c JOIN grp ON c.parent_id = grp.id),
tgt AS (SELECT currency_id FROM companies WHERE id = 1),
l AS (SELECT ml.* FROM ml WHERE parent_state = 'posted' AND date <= DATE '2023-09-30' AND company_id IN (SELECT id FROM grp)),
cv AS (SELECT a.code, l.company_id,
              CAST(CAST(sign((CAST(CAST(l.balance AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(l.balance AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS b
       FROM l JOIN accounts a ON a.id = l.account_id CROSS JOIN tgt
       LEFT JOIN rt rn ON rn.currency_id = tgt.currency_id AND rn.company_id = l.company_id
       LEFT JOIN rt rd ON rd.currency_id = l.company_currency_id AND rd.company_id = l.company_id)
SELECT code, CAST(SUM(b) AS DECIMAL(18,2)) AS balance, COUNT(DISTINCT company_id) AS companies FROM cv GROUP BY code
