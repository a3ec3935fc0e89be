-- Invoice lines by each dimension alone, and in total.
WITH il AS (
  SELECT DISTINCT l.id, m.user_id, m.partner_id, l.analytic_account_id, l.company_id, l.branch_id, l.operating_unit_id, m.state,
         l.date, CAST(date_trunc('month', m.invoice_date_due) AS DATE) AS due_month, l.quantity, l.balance
  FROM move_lines l JOIN moves m ON m.id = l.move_id
  WHERE m.move_type IN ('out_invoice', 'in_invoice', 'out_refund', 'in_refund') AND m.state IN ('draft', 'posted')
    AND l.tax_line_id IS NULL
    AND l.account_id NOT IN (SELECT id FROM accounts WHERE internal_type IN ('receivable', 'payable')))
SELECT CASE WHEN grouping(user_id) = 0 THEN 'user_id' WHEN grouping(partner_id) = 0 THEN 'partner_id'
            WHEN grouping(analytic_account_id) = 0 THEN 'analytic_account_id' WHEN grouping(company_id) = 0 THEN 'company_id'
            WHEN grouping(branch_id) = 0 THEN 'branch_id' WHEN grouping(operating_unit_id) = 0 THEN 'operating_unit_id'
            WHEN grouping(state) = 0 THEN 'state' WHEN grouping(date) = 0 THEN 'date'
            WHEN grouping(due_month) = 0 THEN 'due_month' ELSE '' END AS cut,
       user_id, partner_id, analytic_account_id, company_id, branch_id, operating_unit_id, state, date, due_month,
       COUNT(*) AS line_count, CAST(COALESCE(SUM(quantity), 0) AS DECIMAL(18,4)) AS quantity, CAST(SUM(-balance) AS DECIMAL(18,2)) AS amount
FROM il
GROUP BY GROUPING SETS ((), (user_id), (partner_id), (analytic_account_id), (company_id), (branch_id), (operating_unit_id), (state),
                        (date), (due_month))
