-- Invoice-line measures by branch, unit, type, state and month.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT l.branch_id, l.operating_unit_id, mv.move_type, mv.state, CAST(date_trunc('month', l.date) AS DATE) AS month,
       COUNT(*) AS line_count, CAST(SUM(COALESCE(l.quantity, 0)) AS DECIMAL(18,4)) AS quantity, CAST(SUM(-l.balance) AS DECIMAL(18,2)) AS amount
FROM ml l JOIN moves mv ON mv.id = l.move_id JOIN accounts a ON a.id = l.account_id
WHERE mv.move_type IN ('out_invoice', 'out_refund', 'in_invoice', 'in_refund') AND mv.state IN ('draft', 'posted')
  AND l.tax_line_id IS NULL AND a.internal_type NOT IN ('receivable', 'payable')
GROUP BY ALL
