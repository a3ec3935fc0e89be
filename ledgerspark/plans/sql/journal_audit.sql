-- Journal audit rows of the period with journal totals.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
a AS (SELECT * FROM ml WHERE parent_state <> 'cancel' AND date BETWEEN DATE '2023-04-01' AND DATE '2023-09-30')
SELECT journal_id, id AS line_id, date,
       CASE WHEN move_name = '/' THEN '*' || CAST(move_id AS VARCHAR) ELSE move_name END AS entry,
       account_id, partner_id, COALESCE(substring(name, 1, 35), '') AS label, debit, credit,
       CAST(SUM(debit) OVER (PARTITION BY journal_id) AS DECIMAL(18,2)) AS journal_debit, CAST(SUM(credit) OVER (PARTITION BY journal_id) AS DECIMAL(18,2)) AS journal_credit
FROM a
