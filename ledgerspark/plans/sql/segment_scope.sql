-- Lines of company 1 whose branch and unit are both members of that company.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT DISTINCT id, company_id, branch_id, operating_unit_id FROM ml
WHERE company_id IN (1)
  AND branch_id IN (SELECT id FROM branches WHERE company_id IN (1))
  AND operating_unit_id IN (SELECT id FROM operating_units WHERE company_id IN (1))
