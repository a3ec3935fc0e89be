-- Foreign-currency lines converted at their own date.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
good AS (SELECT currency_id, company_id, name, rate FROM currency_rates WHERE rate > 0),
f AS (SELECT * FROM ml WHERE currency_id <> company_currency_id AND amount_currency IS NOT NULL),
j AS (SELECT f.id, f.amount_currency, f.balance, f.company_id, f.company_currency_id, f.date, g.rate AS line_rate
      FROM f ASOF LEFT JOIN good g ON g.currency_id = f.currency_id AND g.company_id = f.company_id AND f.date >= g.name),
k AS (SELECT j.*, g.rate AS company_rate
      FROM j ASOF LEFT JOIN good g ON g.currency_id = j.company_currency_id AND g.company_id = j.company_id AND j.date >= g.name),
c AS (SELECT id, balance, CAST(CAST(sign((CAST(CAST(amount_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(company_rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * ((abs((CAST(CAST(amount_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) * CAST(CAST(COALESCE(company_rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) * 2 + CAST(CAST(COALESCE(line_rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT)) // (2 * CAST(CAST(COALESCE(line_rate, 1) AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS converted FROM k)
SELECT id, converted, CAST(CASE WHEN converted > 0 THEN converted ELSE 0 END AS DECIMAL(18,2)) AS debit,
       CAST(CASE WHEN converted < 0 THEN -converted ELSE 0 END AS DECIMAL(18,2)) AS credit,
       CAST(converted - balance AS DECIMAL(18,2)) AS difference
FROM c
