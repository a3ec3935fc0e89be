-- Header unit of each line's entry and the resulting line unit.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
h AS (SELECT mv.id AS move_id, COALESCE(mv.operating_unit_id, CASE WHEN mv.move_type <> 'entry' THEN u.default_operating_unit_id END) AS h
      FROM moves mv LEFT JOIN app_users u ON u.id = mv.user_id)
SELECT DISTINCT l.id, l.move_id, h.h AS header_unit_id, COALESCE(h.h, l.operating_unit_id) AS operating_unit_id
FROM ml l LEFT JOIN h ON h.move_id = l.move_id
