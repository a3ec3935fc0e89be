-- Lines whose unit differs from their entry's; entries whose unit differs from their journal's.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT 'line_entry_unit' AS rule, 'move_lines' AS table_name, l.id AS record_id
FROM ml l JOIN moves mv ON mv.id = l.move_id WHERE l.operating_unit_id <> mv.operating_unit_id
UNION ALL
SELECT 'entry_journal_unit', 'moves', mv.id FROM moves mv JOIN journals j ON j.id = mv.journal_id
WHERE mv.operating_unit_id <> j.operating_unit_id
