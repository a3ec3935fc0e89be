-- Distinct lines created before the last cut-off (2026-06-01).
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT id, move_id, account_id, date, balance, create_date FROM ml WHERE create_date < TIMESTAMP '2026-06-01 00:00:00'
