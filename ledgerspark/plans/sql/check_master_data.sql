-- Duplicate unit codes or names, missing clearing accounts, positions without accounts.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT 'unit_code_duplicate' AS rule, 'operating_units' AS table_name, u.id AS record_id FROM operating_units u
WHERE (SELECT COUNT(*) FROM operating_units v WHERE v.company_id = u.company_id AND v.code = u.code) > 1
UNION ALL
SELECT 'unit_name_duplicate', 'operating_units', u.id FROM operating_units u
WHERE (SELECT COUNT(*) FROM operating_units v WHERE v.company_id = u.company_id AND v.name = u.name) > 1
UNION ALL
SELECT 'clearing_account_missing', 'companies', id FROM companies WHERE ou_is_self_balanced AND inter_ou_clearing_account_id IS NULL
UNION ALL
SELECT DISTINCT 'position_without_accounts', 'positions', position_id FROM budget_lines WHERE len(position_account_ids) = 0
