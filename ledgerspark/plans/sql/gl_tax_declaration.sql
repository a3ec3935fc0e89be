-- Base and tax per tax of the customer-invoice journal 11 in the period.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
j AS (SELECT l.* FROM ml l
      WHERE l.parent_state = 'posted' AND l.journal_id = 11 AND l.date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30'
        AND EXISTS (SELECT 1 FROM journals WHERE id = 11 AND type IN ('sale', 'purchase'))),
roles AS (
  SELECT tax_id, balance, 0 AS role FROM (SELECT unnest(list_distinct(tax_ids)) AS tax_id, balance FROM j)
  UNION ALL
  SELECT tax_line_id, balance, 1 FROM j WHERE tax_line_id IS NOT NULL)
SELECT tax_id, CAST(COALESCE(SUM(balance) FILTER (WHERE role = 0), 0) AS DECIMAL(18,2)) AS base, CAST(COALESCE(SUM(balance) FILTER (WHERE role = 1), 0) AS DECIMAL(18,2)) AS tax
FROM roles WHERE tax_id IS NOT NULL GROUP BY tax_id
