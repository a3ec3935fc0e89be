-- Open foreign-currency balances at the rates of 30 September 2023; integers keep the conversion exact.
WITH ml AS (SELECT DISTINCT l.id, l.company_id, l.account_id, l.currency_id, l.company_currency_id, l.balance, l.amount_currency
            FROM move_lines l JOIN accounts a ON a.id = l.account_id
            WHERE l.parent_state = 'posted' AND l.date <= DATE '2023-09-30' AND l.amount_currency IS NOT NULL
              AND l.currency_id <> l.company_currency_id AND a.internal_type IN ('receivable', 'payable', 'liquidity')),
p AS (SELECT * FROM partial_reconciles WHERE max_date <= DATE '2023-09-30'),
o AS (SELECT ml.*,
             balance - COALESCE((SELECT SUM(amount) FROM p WHERE debit_move_id = ml.id), 0)
                     + COALESCE((SELECT SUM(amount) FROM p WHERE credit_move_id = ml.id), 0) AS b,
             amount_currency - COALESCE((SELECT SUM(debit_amount_currency) FROM p WHERE debit_move_id = ml.id), 0)
                             + COALESCE((SELECT SUM(credit_amount_currency) FROM p WHERE credit_move_id = ml.id), 0) AS c
      FROM ml
      WHERE NOT EXISTS (SELECT 1 FROM p WHERE debit_move_id = ml.id AND debit_currency_id <> ml.currency_id)
        AND NOT EXISTS (SELECT 1 FROM p WHERE credit_move_id = ml.id AND credit_currency_id <> ml.currency_id)),
g AS (SELECT company_id, account_id, currency_id, company_currency_id, SUM(c) AS open_currency, SUM(b) AS booked FROM o WHERE b <> 0 GROUP BY ALL),
rt AS (SELECT currency_id, company_id, CAST(CAST(arg_max(rate, name) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS rate FROM currency_rates
       WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY ALL),
x AS (SELECT g.*, CAST(CAST(open_currency AS DECIMAL(38,2)) * 100 AS HUGEINT) * COALESCE(own.rate, 100000000) AS n, COALESCE(other.rate, 100000000) AS d
      FROM g LEFT JOIN rt own ON own.company_id = g.company_id AND own.currency_id = g.company_currency_id
             LEFT JOIN rt other ON other.company_id = g.company_id AND other.currency_id = g.currency_id),
v AS (SELECT *, CAST(CAST(sign(n) * ((abs(n) * 2 + d) // (2 * d)) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) AS revalued FROM x)
SELECT company_id, account_id, currency_id, CAST(open_currency AS DECIMAL(18,2)) AS open_currency, CAST(booked AS DECIMAL(18,2)) AS booked,
       revalued, CAST(revalued - booked AS DECIMAL(18,2)) AS difference
FROM v
