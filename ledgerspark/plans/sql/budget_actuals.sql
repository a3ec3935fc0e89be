-- Actual per budget line from analytic lines within its dates.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
al AS (SELECT DISTINCT * FROM analytic_lines),
hit AS (SELECT b.id, SUM(al.amount) AS s FROM budget_lines b JOIN al ON al.account_id = b.analytic_account_id
        AND list_contains(b.position_account_ids, al.general_account_id) AND al.date BETWEEN b.date_from AND b.date_to
        GROUP BY b.id)
SELECT b.id, CAST(COALESCE(hit.s, 0) AS DECIMAL(18,2)) AS actual FROM budget_lines b LEFT JOIN hit ON hit.id = b.id
