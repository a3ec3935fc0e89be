-- Unit and branch of every payment line.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
pm AS (SELECT * FROM moves WHERE payment_id IS NOT NULL),
links AS (SELECT DISTINCT pl.move_id AS pay, ol.move_id AS inv
          FROM ml pl JOIN partial_reconciles p ON p.debit_move_id = pl.id OR p.credit_move_id = pl.id
          JOIN ml ol ON ol.id = CASE WHEN p.debit_move_id = pl.id THEN p.credit_move_id ELSE p.debit_move_id END
          WHERE pl.move_id IN (SELECT id FROM pm) AND ol.move_id <> pl.move_id),
iu AS (SELECT l.pay, COUNT(DISTINCT mv.operating_unit_id) AS n, min(mv.operating_unit_id) AS unit,
              arg_min(mv.branch_id, mv.id) AS branch
       FROM links l JOIN moves mv ON mv.id = l.inv GROUP BY l.pay)
SELECT DISTINCT l.id, l.move_id,
       CASE WHEN a.internal_type IN ('receivable', 'payable') AND iu.n = 1 THEN iu.unit ELSE j.operating_unit_id END AS operating_unit_id,
       iu.branch AS branch_id
FROM ml l JOIN pm ON pm.id = l.move_id LEFT JOIN journals j ON j.id = pm.journal_id
LEFT JOIN accounts a ON a.id = l.account_id LEFT JOIN iu ON iu.pay = l.move_id
