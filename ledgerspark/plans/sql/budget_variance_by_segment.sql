-- Plans spread over the units their analytic account allows, against posted journal lines.
WITH b AS (SELECT * FROM budget_lines WHERE budget_state <> 'cancel'),
named AS (SELECT DISTINCT a.id AS aa, u.u FROM (SELECT id, UNNEST(operating_unit_ids) AS u FROM analytic_accounts) a, LATERAL (SELECT a.u) u WHERE a.u IS NOT NULL),
allowed AS (
    SELECT b.id, n.u FROM b JOIN named n ON n.aa = b.analytic_account_id
    UNION ALL
    SELECT b.id, o.id FROM b JOIN analytic_accounts a ON a.id = b.analytic_account_id
    JOIN operating_units o ON o.company_id = b.company_id AND o.active
    WHERE a.id NOT IN (SELECT aa FROM named)),
shares AS (SELECT b.id, a.u, CAST(ABS(b.planned_amount) * 100 AS BIGINT) AS cents, SIGN(b.planned_amount) AS sign,
                  ROW_NUMBER() OVER (PARTITION BY b.id ORDER BY a.u) AS place, COUNT(*) OVER (PARTITION BY b.id) AS n
           FROM b LEFT JOIN allowed a ON a.id = b.id),
planned AS (SELECT id, u, CAST(sign * (cents // n + CASE WHEN place <= cents % n THEN 1 ELSE 0 END) AS DECIMAL(18,2)) / 100 AS planned FROM shares),
ml AS (SELECT DISTINCT * FROM move_lines WHERE parent_state = 'posted'),
actual AS (SELECT b.id, ml.operating_unit_id AS u, ml.credit - ml.debit AS actual FROM ml
           JOIN b ON b.analytic_account_id = ml.analytic_account_id AND LIST_CONTAINS(b.position_account_ids, ml.account_id)
           AND ml.date BETWEEN b.date_from AND b.date_to),
both_sides AS (SELECT id, u, planned, 0 AS actual FROM planned UNION ALL SELECT id, u, 0, actual FROM actual)
SELECT b.budget_id, b.position_id, x.u AS operating_unit_id, CAST(SUM(x.planned) AS DECIMAL(18,2)) AS planned,
       CAST(SUM(x.actual) AS DECIMAL(18,2)) AS actual, CAST(SUM(x.actual) - SUM(x.planned) AS DECIMAL(18,2)) AS variance
FROM both_sides x JOIN b ON b.id = x.id GROUP BY ALL
