-- Units and branches each user may pick.
WITH RECURSIVE ml AS (SELECT DISTINCT * FROM move_lines),
tree(anc, des) AS (SELECT id, id FROM companies UNION SELECT t.anc, c.id FROM tree t JOIN companies c ON c.parent_id = t.des)
SELECT DISTINCT u.id AS user_id, 'unit' AS kind, ou.id AS segment_id
FROM app_users u JOIN tree t ON t.anc = u.company_id JOIN operating_units ou ON ou.company_id = t.des AND ou.active
WHERE u.is_unit_manager OR list_contains(u.operating_unit_ids, ou.id)
UNION
SELECT u.id, 'branch', b.id FROM app_users u JOIN branches b ON b.company_id = u.company_id
WHERE u.is_branch_manager OR list_contains(u.branch_ids, b.id)
