-- Units matching each search term by name substring or code prefix.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
terms(term) AS (VALUES ('s'), ('SE'), ('desk'), (''), ('hq'), ('xyz'), ('Ré')),
hits AS (SELECT DISTINCT t.term, u.id AS unit_id, u.code FROM terms t JOIN operating_units u
         ON contains(lower(u.name), lower(t.term)) OR starts_with(lower(u.code), lower(t.term))),
r AS (SELECT term, unit_id, CAST(row_number() OVER (PARTITION BY term ORDER BY code, unit_id) AS INTEGER) AS rank FROM hits)
SELECT term, unit_id, rank FROM r WHERE rank <= 100
