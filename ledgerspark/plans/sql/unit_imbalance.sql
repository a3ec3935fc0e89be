-- Debit minus credit per entry and unit.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT move_id, operating_unit_id, CAST(SUM(debit - credit) AS DECIMAL(18,2)) AS imbalance, COUNT(*) AS line_count
FROM ml GROUP BY move_id, operating_unit_id
