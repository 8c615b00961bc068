-- Latest transaction per id among November 2025 landing days, loaded 2025-12-01 10:00.
WITH t AS (SELECT transaction_id, account_id, transaction_type, amount, transaction_ts, channel, status, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM (SELECT * FROM txn_changes WHERE ingestion_date BETWEEN DATE '2025-11-01' AND DATE '2025-11-30')) WHERE rn = 1)
SELECT transaction_id, account_id, CAST(amount AS VARCHAR) AS amount, status, updated_at, ingestion_date,
       TIMESTAMPTZ '2025-12-01 10:00:00+00' AS bronze_load_ts FROM t
