-- Payments posted across units, with clearing lines between them.
WITH ml AS (SELECT DISTINCT id, move_id, account_id, debit, credit FROM move_lines),
pay AS (SELECT m.id, m.company_id, j.operating_unit_id AS payer FROM moves m LEFT JOIN journals j ON j.id = m.journal_id
        WHERE m.payment_id IS NOT NULL AND m.state = 'posted'),
ends AS (SELECT debit_move_id AS a, credit_move_id AS b FROM partial_reconciles UNION ALL SELECT credit_move_id, debit_move_id FROM partial_reconciles),
invoices AS (SELECT DISTINCT pay.id AS move_id, o.move_id AS invoice FROM pay JOIN ml ON ml.move_id = pay.id JOIN ends e ON e.a = ml.id
             JOIN ml o ON o.id = e.b WHERE o.move_id <> pay.id),
facts AS (SELECT i.move_id, COUNT(DISTINCT h.operating_unit_id) AS n, MIN(h.operating_unit_id) AS unit FROM invoices i JOIN moves h ON h.id = i.invoice GROUP BY ALL),
first_one AS (SELECT i.move_id, h.branch_id FROM (SELECT move_id, MIN(invoice) AS invoice FROM invoices GROUP BY ALL) i JOIN moves h ON h.id = i.invoice),
tagged AS (SELECT ml.move_id, ml.id AS line_id, pay.company_id, COALESCE(f.n, 0) AS n, o.branch_id, ml.account_id, ml.debit, ml.credit,
                  CASE WHEN f.n = 1 AND a.internal_type IN ('receivable', 'payable') THEN f.unit ELSE pay.payer END AS unit
           FROM ml JOIN pay ON pay.id = ml.move_id LEFT JOIN facts f ON f.move_id = pay.id LEFT JOIN first_one o ON o.move_id = pay.id
           LEFT JOIN accounts a ON a.id = ml.account_id),
several AS (SELECT move_id FROM tagged GROUP BY move_id HAVING COUNT(DISTINCT unit) > 1),
clearing AS (SELECT t.move_id, t.unit, t.branch_id, c.inter_ou_clearing_account_id AS account_id, SUM(t.debit - t.credit) AS s
             FROM tagged t JOIN several USING (move_id) JOIN companies c ON c.id = t.company_id AND c.ou_is_self_balanced
             WHERE t.unit IS NOT NULL GROUP BY ALL HAVING SUM(t.debit - t.credit) <> 0),
rejected AS (SELECT move_id FROM tagged WHERE n > 1 UNION SELECT move_id FROM clearing WHERE account_id IS NULL
             UNION SELECT t.move_id FROM tagged t JOIN companies c ON c.id = t.company_id AND c.ou_is_self_balanced WHERE t.unit IS NULL)
SELECT * FROM (
    SELECT move_id, line_id, unit AS operating_unit_id, false AS is_clearing, branch_id, account_id, debit, credit FROM tagged
    UNION ALL
    SELECT move_id, NULL, unit, true, branch_id, account_id, CAST(GREATEST(-s, 0) AS DECIMAL(18,2)), CAST(GREATEST(s, 0) AS DECIMAL(18,2)) FROM clearing
) ANTI JOIN rejected USING (move_id)
