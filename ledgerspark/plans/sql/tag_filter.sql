-- Lines whose account has tag 1 or 2 and that carry analytic tag 3, 7 or 9.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT l.id FROM ml l JOIN accounts a ON a.id = l.account_id
WHERE list_has_any(a.tag_ids, [1, 2]) AND list_has_any(l.analytic_tag_ids, [3, 7, 9])
