-- An income statement of four levels and the net assets, per company and operating unit.
WITH RECURSIVE layout(line, parent, rule, sign, movement, weight) AS (VALUES
  ('result', NULL, NULL, 1, FALSE, 1), ('operating_result', 'result', NULL, 1, FALSE, 1),
  ('gross_margin', 'operating_result', NULL, 1, FALSE, 1), ('sales', 'gross_margin', '^4[01]', -1, TRUE, 1),
  ('cost_of_goods', 'gross_margin', '^50', 1, TRUE, -1), ('overheads', 'operating_result', NULL, 1, TRUE, -1),
  ('staff', 'overheads', '^6[23]0000$', 1, TRUE, 1), ('premises', 'overheads', '^6[14]0000$', 1, TRUE, 1),
  ('other_overheads', 'overheads', '^6[568]0000$', 1, TRUE, 1), ('other_income', 'result', '^45', -1, TRUE, 1),
  ('exchange_differences', 'result', '^[46]70000$', -1, TRUE, 1), ('net_assets', NULL, NULL, 1, FALSE, 1),
  ('assets', 'net_assets', 'asset', 1, FALSE, 1), ('liabilities', 'net_assets', 'liability', -1, FALSE, -1)),
depth(line, level) AS (
  SELECT line, 0 FROM layout WHERE parent IS NULL
  UNION ALL SELECT layout.line, level + 1 FROM layout JOIN depth ON depth.line = layout.parent),
ml AS (SELECT DISTINCT l.id, l.company_id, l.operating_unit_id, l.date, l.balance, a.code, a.internal_group
       FROM move_lines l JOIN accounts a ON a.id = l.account_id WHERE l.parent_state = 'posted'),
own AS (SELECT company_id, operating_unit_id, line, parent, weight,
               sign * balance * CAST(date <= DATE '2023-09-30' AND (NOT movement OR date >= DATE '2023-01-01') AS INT) AS b,
               sign * balance * CAST(date <= DATE '2022-09-30' AND (NOT movement OR date >= DATE '2022-01-01') AS INT) AS c
        FROM ml JOIN layout ON regexp_matches(code, rule) OR internal_group = rule WHERE date <= DATE '2023-09-30'),
fed AS (SELECT * FROM own
        UNION ALL
        SELECT company_id, operating_unit_id, layout.line, layout.parent, layout.weight, fed.weight * b, fed.weight * c
        FROM fed JOIN layout ON layout.line = fed.parent)
SELECT company_id, operating_unit_id, line, level, CAST(SUM(b) AS DECIMAL(18,2)) AS balance,
       CAST(SUM(c) AS DECIMAL(18,2)) AS comparison_balance
FROM fed JOIN depth USING (line) GROUP BY ALL
