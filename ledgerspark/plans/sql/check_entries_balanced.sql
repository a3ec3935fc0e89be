-- Entries whose distinct lines do not sum to zero.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT 'entry_unbalanced' AS rule, move_id AS record_id, CAST(SUM(balance) AS DECIMAL(18,2)) AS difference
FROM ml GROUP BY move_id HAVING SUM(balance) <> 0
