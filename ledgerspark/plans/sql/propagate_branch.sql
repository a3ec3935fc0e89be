-- Each line's branch after taking its entry's (or user's) branch.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT l.id, l.move_id, COALESCE(mv.branch_id, u.branch_id) AS branch_id
FROM ml l LEFT JOIN moves mv ON mv.id = l.move_id LEFT JOIN app_users u ON u.id = mv.user_id
