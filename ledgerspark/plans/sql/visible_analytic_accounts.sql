-- Analytic accounts that user 7 may use: of the user's company or shared, and open to one of the user's units or to all.
SELECT a.id, a.company_id, a.operating_unit_ids FROM analytic_accounts a, (SELECT * FROM app_users WHERE id = 7) me
WHERE (a.company_id IS NULL OR a.company_id = me.company_id)
  AND (LEN(a.operating_unit_ids) = 0 OR LIST_HAS_ANY(a.operating_unit_ids, me.operating_unit_ids))
