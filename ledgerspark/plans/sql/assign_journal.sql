-- Journal of each entry after moving mismatched entries to a journal of their unit.
WITH ml AS (SELECT DISTINCT * FROM move_lines),
j AS (SELECT mv.id, mv.journal_id, mv.operating_unit_id AS u, cj.company_id, cj.type, cj.operating_unit_id AS ju
      FROM moves mv LEFT JOIN journals cj ON cj.id = mv.journal_id),
n AS (SELECT j.id, j.journal_id,
             CASE WHEN j.u IS NOT NULL AND (j.ju IS NULL OR j.ju <> j.u) THEN
               COALESCE((SELECT min(x.id) FROM journals x WHERE x.company_id = j.company_id AND x.type = j.type AND x.operating_unit_id = j.u),
                        (SELECT min(x.id) FROM journals x WHERE x.company_id = j.company_id AND x.type = j.type), j.journal_id)
             ELSE j.journal_id END AS nj FROM j)
SELECT id, nj AS journal_id, nj <> journal_id AS changed FROM n
