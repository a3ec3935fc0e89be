-- Distinct partners and lines with posted activity per company and month.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS month, CAST(COUNT(DISTINCT partner_id) AS DOUBLE) AS partners,
       COUNT(*) AS line_count
FROM ml WHERE parent_state = 'posted' AND partner_id IS NOT NULL GROUP BY ALL
