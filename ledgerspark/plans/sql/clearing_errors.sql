-- Entries needing clearing lines in self-balanced companies without a clearing account.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
s AS (SELECT move_id, company_id, operating_unit_id, SUM(debit - credit) AS s FROM ml
      WHERE parent_state = 'posted' AND operating_unit_id IS NOT NULL GROUP BY ALL),
n AS (SELECT move_id, COUNT(*) AS units FROM s GROUP BY move_id)
SELECT DISTINCT 'clearing_account_missing' AS reason, s.move_id, s.company_id
FROM s JOIN n ON n.move_id = s.move_id JOIN companies c ON c.id = s.company_id AND c.ou_is_self_balanced
WHERE n.units > 1 AND s.s <> 0 AND c.inter_ou_clearing_account_id IS NULL
