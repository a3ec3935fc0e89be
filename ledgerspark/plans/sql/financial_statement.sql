-- Balance sheet and profit and loss per company and unit, September 2023 against September 2022.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.*, a.internal_group AS g FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30'),
cells AS (
  SELECT company_id, operating_unit_id, g AS line, debit, credit, balance,
         CASE WHEN g IN ('income', 'expense') THEN date >= DATE '2023-01-01' ELSE true END AS cur,
         CASE WHEN g IN ('income', 'expense') THEN date >= DATE '2022-01-01' AND date <= DATE '2022-09-30' ELSE date <= DATE '2022-09-30' END AS cmp
  FROM l
  UNION ALL
  SELECT company_id, operating_unit_id, 'equity', debit, credit, balance, true, date <= DATE '2022-09-30'
  FROM l WHERE g IN ('income', 'expense')),
leaves AS (SELECT company_id, operating_unit_id, line,
                  COALESCE(SUM(debit) FILTER (WHERE cur), 0) AS debit, COALESCE(SUM(credit) FILTER (WHERE cur), 0) AS credit,
                  COALESCE(SUM(balance) FILTER (WHERE cur), 0) AS b, COALESCE(SUM(balance) FILTER (WHERE cmp), 0) AS c
           FROM cells GROUP BY ALL),
tree(line, statement, sign, weight) AS (VALUES ('asset', 'balance_sheet', 1, 1), ('liability', 'balance_sheet', -1, 0),
           ('equity', 'balance_sheet', -1, 0), ('income', 'profit_and_loss', -1, 1), ('expense', 'profit_and_loss', 1, -1)),
signed AS (SELECT lv.company_id, lv.operating_unit_id, t.statement, lv.line, t.weight, CAST(lv.debit AS DECIMAL(18,2)) AS debit,
                  CAST(lv.credit AS DECIMAL(18,2)) AS credit, CAST(lv.b * t.sign AS DECIMAL(18,2)) AS balance, CAST(lv.c * t.sign AS DECIMAL(18,2)) AS comparison_balance
           FROM leaves lv JOIN tree t ON t.line = lv.line)
SELECT company_id, operating_unit_id, statement, statement AS line, 0 AS level,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance * weight) AS DECIMAL(18,2)) AS balance,
       CAST(SUM(comparison_balance * weight) AS DECIMAL(18,2)) AS comparison_balance
FROM signed WHERE weight <> 0 GROUP BY company_id, operating_unit_id, statement
UNION ALL
SELECT company_id, operating_unit_id, statement, line, 1, debit, credit, balance, comparison_balance FROM signed
