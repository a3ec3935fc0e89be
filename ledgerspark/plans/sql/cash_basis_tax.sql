-- Base and tax of on-payment taxes from exigible lines, per tax and account.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
t AS (SELECT * FROM ml WHERE parent_state = 'posted' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'),
roles AS (
  SELECT tax_id, account_id, balance, tax_exigible, 0 AS role FROM (SELECT unnest(list_distinct(tax_ids)) AS tax_id, account_id, balance, tax_exigible FROM t)
  UNION ALL SELECT tax_line_id, account_id, balance, tax_exigible, 1 FROM t WHERE tax_line_id IS NOT NULL)
SELECT tax_id, account_id, CAST(COALESCE(SUM(balance) FILTER (WHERE role = 0), 0) AS DECIMAL(18,2)) AS net, CAST(COALESCE(SUM(balance) FILTER (WHERE role = 1), 0) AS DECIMAL(18,2)) AS tax
FROM roles WHERE tax_id IN (13, 23, 33, 43) AND tax_exigible GROUP BY tax_id, account_id
