-- Account rows with the balance as exact two-decimal text.
SELECT account_id, customer_id, account_type, CAST(balance AS VARCHAR) AS balance, currency, status,
       opened_date, created_at, updated_at, ingestion_date
FROM account_changes
