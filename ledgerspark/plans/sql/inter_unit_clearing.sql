-- Clearing lines balancing each unit's share of multi-unit posted entries.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
s AS (SELECT move_id, company_id, operating_unit_id, SUM(debit - credit) AS s FROM ml
      WHERE parent_state = 'posted' AND operating_unit_id IS NOT NULL GROUP BY ALL),
n AS (SELECT move_id, COUNT(*) AS units FROM s GROUP BY move_id),
tg AS (SELECT s.*, c.inter_ou_clearing_account_id AS account_id FROM s JOIN n ON n.move_id = s.move_id
       JOIN companies c ON c.id = s.company_id AND c.ou_is_self_balanced WHERE n.units > 1 AND s.s <> 0)
SELECT tg.move_id, tg.operating_unit_id, tg.account_id, mv.journal_id, mv.date, mv.partner_id, mv.branch_id,
       CAST(CASE WHEN s < 0 THEN -s ELSE 0 END AS DECIMAL(18,2)) AS debit, CAST(CASE WHEN s > 0 THEN s ELSE 0 END AS DECIMAL(18,2)) AS credit
FROM tg JOIN moves mv ON mv.id = tg.move_id WHERE tg.account_id IS NOT NULL
