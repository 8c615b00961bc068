-- Account source rows of 2025-06-02 against the current versions before it.
WITH src AS (SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM (SELECT * FROM account_changes WHERE ingestion_date <= DATE '2025-06-02')) WHERE rn = 1),
cur AS (SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM (SELECT * FROM account_changes WHERE ingestion_date < DATE '2025-06-02')) WHERE rn = 1)
SELECT s.account_id, c.account_id IS NOT NULL AS matched,
       CASE WHEN c.account_id IS NULL THEN NULL ELSE (s.account_type IS DISTINCT FROM c.account_type OR s.status IS DISTINCT FROM c.status OR s.customer_id IS DISTINCT FROM c.customer_id) END AS changed
FROM src s LEFT JOIN cur c USING (account_id)
