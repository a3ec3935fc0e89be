-- Balance per company and unit on the inter-unit clearing account, booked and pending.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
dl AS (SELECT * FROM ml WHERE parent_state = 'posted' AND date <= DATE '2023-09-30'),
booked AS (SELECT l.company_id, l.operating_unit_id, SUM(l.balance) AS b FROM dl l
           JOIN companies c ON c.id = l.company_id AND c.inter_ou_clearing_account_id = l.account_id
           GROUP BY l.company_id, l.operating_unit_id),
s AS (SELECT move_id, company_id, operating_unit_id, SUM(debit - credit) AS s FROM dl
      WHERE operating_unit_id IS NOT NULL GROUP BY ALL),
n AS (SELECT move_id, COUNT(*) AS units FROM s GROUP BY move_id),
tg AS (SELECT s.*, c.inter_ou_clearing_account_id AS account_id FROM s JOIN n ON n.move_id = s.move_id
       JOIN companies c ON c.id = s.company_id AND c.ou_is_self_balanced WHERE n.units > 1 AND s.s <> 0),
pend AS (SELECT mv.company_id, tg.operating_unit_id, SUM(-tg.s) AS p FROM tg JOIN moves mv ON mv.id = tg.move_id
         WHERE tg.account_id IS NOT NULL GROUP BY mv.company_id, tg.operating_unit_id)
SELECT COALESCE(b.company_id, p.company_id) AS company_id, COALESCE(b.operating_unit_id, p.operating_unit_id) AS operating_unit_id,
       CAST(COALESCE(b.b, 0) AS DECIMAL(18,2)) AS booked, CAST(COALESCE(p.p, 0) AS DECIMAL(18,2)) AS pending, CAST(COALESCE(b.b, 0) + COALESCE(p.p, 0) AS DECIMAL(18,2)) AS position
FROM booked b FULL JOIN pend p ON b.company_id = p.company_id AND b.operating_unit_id = p.operating_unit_id
