-- Lines and entries whose unit belongs to another company.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT 'unit_company' AS rule, 'move_lines' AS table_name, l.id AS record_id
FROM ml l JOIN operating_units u ON u.id = l.operating_unit_id WHERE l.company_id <> u.company_id
UNION ALL
SELECT 'unit_company', 'moves', mv.id FROM moves mv JOIN operating_units u ON u.id = mv.operating_unit_id
WHERE mv.company_id <> u.company_id
