-- French account names with fallback to the base name.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT id, code, CASE WHEN name_translations.fr_FR IS NOT NULL AND name_translations.fr_FR <> '' THEN name_translations.fr_FR ELSE name END AS display_name
FROM accounts
