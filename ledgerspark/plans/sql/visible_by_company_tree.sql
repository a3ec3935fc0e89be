-- Budget lines visible to user 7 through the company tree.
WITH RECURSIVE ml AS (SELECT DISTINCT * FROM move_lines),
tree(id) AS (SELECT company_id FROM app_users WHERE id = 7 UNION SELECT c.id FROM companies c JOIN tree t ON c.parent_id = t.id)
SELECT id, company_id FROM budget_lines WHERE company_id IS NULL OR company_id IN (SELECT id FROM tree)
