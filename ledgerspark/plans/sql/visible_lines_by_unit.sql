-- Lines user 7 may see.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT id, operating_unit_id FROM ml
WHERE operating_unit_id IS NULL OR list_contains((SELECT operating_unit_ids FROM app_users WHERE id = 7), operating_unit_id)
