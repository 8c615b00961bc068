-- Child rows with a non-NULL key, and those whose key matches no parent row.
SELECT 'account_changes' AS source_table, 'customer_id' AS column_name, 'FOREIGN_KEY' AS rule_type,
       'ERROR' AS severity, count(*) AS rows_checked,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM customer_changes)) AS violations
FROM account_changes WHERE customer_id IS NOT NULL
UNION ALL
SELECT 'txn_changes', 'account_id', 'FOREIGN_KEY', 'ERROR', count(*),
       count(*) FILTER (WHERE account_id NOT IN (SELECT account_id FROM account_changes))
FROM txn_changes WHERE account_id IS NOT NULL
