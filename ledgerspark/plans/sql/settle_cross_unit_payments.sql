-- Status of each posted payment against its invoices' unit.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
pm AS (SELECT * FROM moves WHERE payment_id IS NOT NULL AND state = 'posted'),
links AS (SELECT DISTINCT pl.move_id AS pay, ol.move_id AS inv
          FROM ml pl JOIN partial_reconciles p ON p.debit_move_id = pl.id OR p.credit_move_id = pl.id
          JOIN ml ol ON ol.id = CASE WHEN p.debit_move_id = pl.id THEN p.credit_move_id ELSE p.debit_move_id END
          WHERE pl.move_id IN (SELECT id FROM pm) AND ol.move_id <> pl.move_id),
iu AS (SELECT l.pay, COUNT(DISTINCT mv.operating_unit_id) AS n, min(mv.operating_unit_id) AS unit,
              arg_min(mv.branch_id, mv.id) AS branch
       FROM links l JOIN moves mv ON mv.id = l.inv GROUP BY l.pay)
SELECT pm.id AS move_id, j.operating_unit_id AS payment_unit_id, CASE WHEN iu.n = 1 THEN iu.unit END AS invoice_unit_id,
       CASE WHEN COALESCE(iu.n, 0) > 1 THEN 'rejected' WHEN COALESCE(iu.n, 0) = 0 THEN 'unmatched'
            WHEN iu.unit = j.operating_unit_id THEN 'same_unit' ELSE 'settle' END AS status
FROM pm LEFT JOIN journals j ON j.id = pm.journal_id LEFT JOIN iu ON iu.pay = pm.id
