-- One row per transaction id: batch over stream, then newest time.
WITH decoded AS (
  SELECT msg_id, publish_ts, try(decode(payload)) AS s FROM txn_messages
), objects AS (
  SELECT msg_id, publish_ts, s FROM decoded
  WHERE CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END
), typed AS (
  SELECT msg_id, publish_ts, s,
         json_type(s, '$.event_id') AS k_event_id, json_type(s, '$.transaction_id') AS k_transaction_id,
         json_type(s, '$.account_id') AS k_account_id, json_type(s, '$.customer_id') AS k_customer_id,
         json_type(s, '$.amount') AS k_amount, json_type(s, '$.currency') AS k_currency,
         json_type(s, '$.transaction_type') AS k_transaction_type, json_type(s, '$.channel') AS k_channel,
         json_type(s, '$.merchant') AS k_merchant, json_type(s, '$.event_ts') AS k_event_ts,
         json_type(s, '$.status') AS k_status,
         json_extract_string(s, '$.event_ts') AS ts_text
  FROM objects
), events AS (
  SELECT msg_id, publish_ts,
         json_extract_string(s, '$.event_id') AS event_id,
         json_extract_string(s, '$.transaction_id') AS transaction_id,
         CAST(json_extract_string(s, '$.account_id') AS BIGINT) AS account_id,
         CAST(json_extract_string(s, '$.customer_id') AS BIGINT) AS customer_id,
         TRY_CAST(json_extract_string(s, '$.amount') AS DECIMAL(38,9)) AS amount,
         json_extract_string(s, '$.currency') AS currency,
         json_extract_string(s, '$.transaction_type') AS transaction_type,
         json_extract_string(s, '$.channel') AS channel,
         json_extract_string(s, '$.merchant') AS merchant,
         TRY_CAST(CASE WHEN regexp_matches(ts_text, '(Z|z|[+-]\d{2}(:?\d{2})?)$') THEN ts_text ELSE ts_text || 'Z' END
                  AS TIMESTAMPTZ) AS event_ts,
         CASE WHEN k_status = 'VARCHAR' THEN json_extract_string(s, '$.status') END AS status
  FROM typed
  WHERE k_event_id IN ('VARCHAR', 'NULL') AND k_transaction_id IN ('VARCHAR', 'NULL')
    AND k_account_id IN ('BIGINT', 'UBIGINT', 'NULL') AND k_customer_id IN ('BIGINT', 'UBIGINT', 'NULL')
    AND k_currency IN ('VARCHAR', 'NULL') AND k_transaction_type IN ('VARCHAR', 'NULL')
    AND k_channel IN ('VARCHAR', 'NULL') AND k_merchant IN ('VARCHAR', 'NULL')
    AND (k_amount IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
         OR (k_amount = 'VARCHAR' AND TRY_CAST(json_extract_string(s, '$.amount') AS DECIMAL(38,9)) IS NOT NULL))
    AND k_event_ts = 'VARCHAR' AND regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|z|[+-]\d{2}(:?\d{2})?)?$')
), valid AS (
  SELECT * FROM events WHERE event_ts IS NOT NULL
), windowed AS (
  SELECT *, (epoch_us(event_ts) // 60000000) * 60000000 AS window_start_us,
         (epoch_us(event_ts) // 60000000) * 60000000 + 60000000 AS window_end_us
  FROM valid
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, window_start_us ORDER BY publish_ts, msg_id) AS rn
    FROM windowed WHERE epoch_us(publish_ts) - window_end_us <= 300000000) WHERE rn = 1
),
tl AS (SELECT transaction_id, account_id, transaction_type, amount, transaction_ts, channel, status, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM txn_changes) WHERE rn = 1),
al AS (SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM account_changes) WHERE rn = 1),
unified AS (
  SELECT CAST(t.transaction_id AS VARCHAR) AS transaction_id, t.account_id, a.customer_id,
         t.transaction_type, CAST(t.amount AS DECIMAL(38,9)) AS amount, CAST(NULL AS VARCHAR) AS currency,
         t.channel, CAST(NULL AS VARCHAR) AS merchant, t.status, t.transaction_ts,
         'BATCH' AS source_system, 1 AS source_priority
  FROM tl t JOIN al a ON t.account_id = a.account_id
  UNION ALL
  SELECT transaction_id, account_id, customer_id, transaction_type, amount, currency, channel, merchant,
         CAST(NULL AS VARCHAR), event_ts, 'STREAMING', 2
  FROM kept
), fact AS (
  SELECT transaction_id, account_id, customer_id, transaction_type, amount, currency, channel, merchant, status, transaction_ts, source_system, source_priority FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY source_priority,
           transaction_ts DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, merchant DESC NULLS LAST, status DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM unified) WHERE rn = 1
)
SELECT * FROM fact
