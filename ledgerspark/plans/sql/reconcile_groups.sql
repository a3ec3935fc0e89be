-- Clusters of lines linked by partial reconciliations, by transitive closure.
WITH RECURSIVE ml AS (SELECT DISTINCT * FROM move_lines),
e AS (SELECT debit_move_id AS a, credit_move_id AS b FROM partial_reconciles
      UNION SELECT credit_move_id, debit_move_id FROM partial_reconciles),
reach(v, w) AS (SELECT a, a FROM e UNION SELECT r.v, e.b FROM reach r JOIN e ON e.a = r.w),
g AS (SELECT v, min(w) AS group_id FROM reach GROUP BY v)
SELECT v AS line_id, group_id, COUNT(*) OVER (PARTITION BY group_id) AS group_size FROM g
