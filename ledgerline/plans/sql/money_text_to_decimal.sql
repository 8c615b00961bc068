-- Latest transaction amounts restored from text.
WITH t AS (SELECT transaction_id, account_id, transaction_type, amount, transaction_ts, channel, status, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM txn_changes) WHERE rn = 1)
SELECT transaction_id, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,9)) AS amount FROM t
