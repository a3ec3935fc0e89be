-- Interest at 8 percent from April to September 2023, day by day.
WITH items AS (SELECT DISTINCT l.id, l.company_id, l.partner_id, l.date, COALESCE(l.date_maturity, l.date) AS due, l.balance
               FROM move_lines l JOIN accounts a ON a.id = l.account_id
               WHERE a.internal_type = 'receivable' AND l.parent_state = 'posted' AND l.partner_id IS NOT NULL AND l.balance > 0),
days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2023-04-01', DATE '2023-10-01', INTERVAL 1 DAY) t(d)),
late AS (SELECT items.*, d FROM items JOIN days ON d > due AND d >= date),
paid AS (SELECT late.id, d, SUM(amount) AS paid FROM late JOIN partial_reconciles p ON p.debit_move_id = late.id AND p.max_date <= d GROUP BY ALL),
still AS (SELECT late.*, balance - COALESCE(paid, 0) AS o FROM late LEFT JOIN paid USING (id, d))
SELECT id AS line_id, company_id, partner_id, COUNT(*) AS late_days,
       CAST(((CAST(SUM(o) * 100 AS HUGEINT) * 8 * 2 + 36500) // (2 * 36500)) * 0.01 AS DECIMAL(18,2)) AS interest
FROM still WHERE o > 0 GROUP BY ALL
