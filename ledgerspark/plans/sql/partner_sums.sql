-- Partner ledger sums in the period and before it, per partner.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
l AS (SELECT ml.* FROM ml JOIN accounts a ON a.id = ml.account_id
      WHERE a.internal_type IN ('receivable', 'payable') AND ml.parent_state = 'posted' AND ml.date <= DATE '2023-09-30')
SELECT partner_id, CASE WHEN date < DATE '2023-04-01' THEN 'initial_balance' ELSE 'sum' END AS key,
       CAST(SUM(debit) AS DECIMAL(18,2)) AS debit, CAST(SUM(credit) AS DECIMAL(18,2)) AS credit, CAST(SUM(balance) AS DECIMAL(18,2)) AS balance
FROM l GROUP BY ALL
