-- Posted payments whose matched entries carry several units.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
pm AS (SELECT * FROM moves WHERE payment_id IS NOT NULL AND state = 'posted'),
links AS (SELECT DISTINCT pl.move_id AS pay, ol.move_id AS inv
          FROM ml pl JOIN partial_reconciles p ON p.debit_move_id = pl.id OR p.credit_move_id = pl.id
          JOIN ml ol ON ol.id = CASE WHEN p.debit_move_id = pl.id THEN p.credit_move_id ELSE p.debit_move_id END
          WHERE pl.move_id IN (SELECT id FROM pm) AND ol.move_id <> pl.move_id),
iu AS (SELECT l.pay, list_sort(list(DISTINCT mv.operating_unit_id) FILTER (WHERE mv.operating_unit_id IS NOT NULL)) AS units
       FROM links l JOIN moves mv ON mv.id = l.inv GROUP BY l.pay)
SELECT pm.id AS move_id, j.operating_unit_id AS payment_unit_id, iu.units AS invoice_units
FROM pm JOIN iu ON iu.pay = pm.id LEFT JOIN journals j ON j.id = pm.journal_id WHERE len(iu.units) > 1
