-- Latest positive rate on or before the report date per currency and company.
WITH ml AS (SELECT DISTINCT * FROM move_lines)
SELECT currency_id, company_id, arg_max(rate, name) AS rate, max(name) AS rate_date
FROM currency_rates WHERE rate > 0 AND name <= DATE '2023-09-30' GROUP BY currency_id, company_id
