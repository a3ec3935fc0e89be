-- Lines and bank or cash journals without a unit in self-balanced companies.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT 'line_unit_required' AS rule, 'move_lines' AS table_name, l.id AS record_id FROM ml l
JOIN companies c ON c.id = l.company_id AND c.ou_is_self_balanced WHERE l.operating_unit_id IS NULL
UNION ALL
SELECT 'journal_unit_required', 'journals', j.id FROM journals j JOIN companies c ON c.id = j.company_id AND c.ou_is_self_balanced
WHERE j.type IN ('bank', 'cash') AND j.operating_unit_id IS NULL
