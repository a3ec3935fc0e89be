-- Line amounts in currency 2 at the report date, rounded per line.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
rt AS (SELECT currency_id, company_id, arg_max(rate, name) AS rate FROM currency_rates
       WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY currency_id, company_id)
SELECT l.id, CAST(CAST(sign((CAST(CAST(l.debit AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(l.debit AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS debit,
       CAST(CAST(sign((CAST(CAST(l.credit AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(l.credit AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS credit,
       CAST(CAST(sign((CAST(CAST(l.balance AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(l.balance AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(rn.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(rd.rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS balance
FROM ml l LEFT JOIN rt rn ON rn.currency_id = 2 AND rn.company_id = l.company_id
LEFT JOIN rt rd ON rd.currency_id = l.company_currency_id AND rd.company_id = l.company_id
