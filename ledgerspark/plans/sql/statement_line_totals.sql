-- Debit, credit and balance of the default 2023 statement lines per company.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.*, a.internal_group, a.internal_type FROM ml LEFT JOIN accounts a ON a.id = ml.account_id
      WHERE ml.parent_state = 'posted' AND year(ml.date) = 2023),
tagged AS (
  SELECT 'revenue' AS statement_line, * FROM l WHERE internal_group = 'income'
  UNION ALL SELECT 'costs', * FROM l WHERE internal_group = 'expense'
  UNION ALL SELECT 'taxed_sales', * FROM l WHERE internal_group = 'income' AND len(tax_ids) > 0
  UNION ALL SELECT 'cash_movements', * FROM l WHERE internal_type = 'liquidity'
  UNION ALL SELECT 'unit_tagged', * FROM l WHERE account_id IS NOT NULL AND operating_unit_id IS NOT NULL)
SELECT statement_line, company_id, CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM tagged GROUP BY statement_line, company_id
