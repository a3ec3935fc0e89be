-- Distinct journal lines that pass every validation rule, with their entry's type and state.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
v AS (SELECT l.*, mv.move_type, mv.state, mv.id IS NOT NULL AS has_entry, a.company_id AS acomp
      FROM ml l LEFT JOIN moves mv ON mv.id = l.move_id LEFT JOIN accounts a ON a.id = l.account_id)
SELECT id, move_id, company_id, journal_id, account_id, partner_id, branch_id, operating_unit_id, date, debit, credit,
       balance, move_type, state
FROM v WHERE debit >= 0 AND credit >= 0 AND NOT (debit > 0 AND credit > 0) AND balance = debit - credit
  AND has_entry AND acomp IS NOT NULL AND acomp = company_id
