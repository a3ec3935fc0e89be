-- Effective unit grants per user.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT user_id, operating_unit_id FROM (
  SELECT id AS user_id, unnest(operating_unit_ids) AS operating_unit_id FROM app_users
  UNION ALL SELECT create_uid, id FROM operating_units WHERE create_uid IS NOT NULL
  UNION ALL SELECT id, default_operating_unit_id FROM app_users
            WHERE len(operating_unit_ids) = 0 AND default_operating_unit_id IS NOT NULL)
WHERE operating_unit_id IS NOT NULL
