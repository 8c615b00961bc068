-- The customer mart as each load saw it: every snapshot recomputed from the data as of that load.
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
loads AS (SELECT DISTINCT ingestion_date AS d FROM (
  SELECT ingestion_date FROM customer_changes UNION ALL SELECT ingestion_date FROM account_changes
  UNION ALL SELECT ingestion_date FROM txn_changes)),
cust_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.d, x.*, row_number() OVER (PARTITION BY l.d, x.customer_id
           ORDER BY x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST, x.customer_id DESC NULLS LAST, x.first_name DESC NULLS LAST, x.last_name DESC NULLS LAST, x.date_of_birth DESC NULLS LAST, x.email DESC NULLS LAST, x.phone DESC NULLS LAST, x.kyc_status DESC NULLS LAST, x.created_at DESC NULLS LAST, x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST) AS rn
    FROM loads l JOIN customer_changes x ON x.ingestion_date <= l.d) WHERE rn = 1),
acc_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.d, x.*, row_number() OVER (PARTITION BY l.d, x.account_id
           ORDER BY x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST, x.account_id DESC NULLS LAST, x.customer_id DESC NULLS LAST, x.account_type DESC NULLS LAST, x.balance DESC NULLS LAST, x.currency DESC NULLS LAST, x.status DESC NULLS LAST, x.opened_date DESC NULLS LAST, x.created_at DESC NULLS LAST, x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST) AS rn
    FROM loads l JOIN account_changes x ON x.ingestion_date <= l.d) WHERE rn = 1),
txn_d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT l.d, x.*, row_number() OVER (PARTITION BY l.d, x.transaction_id
           ORDER BY x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST, x.transaction_id DESC NULLS LAST, x.account_id DESC NULLS LAST, x.transaction_type DESC NULLS LAST, x.amount DESC NULLS LAST, x.transaction_ts DESC NULLS LAST, x.channel DESC NULLS LAST, x.status DESC NULLS LAST, x.created_at DESC NULLS LAST, x.updated_at DESC NULLS LAST, x.ingestion_date DESC NULLS LAST) AS rn
    FROM loads l JOIN txn_changes x ON x.ingestion_date <= l.d) WHERE rn = 1),
u AS (
  SELECT t.d, CAST(t.transaction_id AS VARCHAR) AS transaction_id, t.account_id, a.customer_id,
         t.transaction_type, CAST(t.amount AS DECIMAL(38,9)) AS amount, CAST(NULL AS VARCHAR) AS currency,
         t.channel, CAST(NULL AS VARCHAR) AS merchant, t.status, t.transaction_ts,
         'BATCH' AS source_system, 1 AS source_priority
  FROM txn_d t JOIN acc_d a ON a.d = t.d AND a.account_id = t.account_id
  UNION ALL
  SELECT l.d, k.transaction_id, k.account_id, k.customer_id, k.transaction_type, k.amount, k.currency,
         k.channel, k.merchant, CAST(NULL AS VARCHAR), k.event_ts, 'STREAMING', 2
  FROM loads l JOIN kept k
    ON k.event_ts < make_timestamptz((CAST(l.d - DATE '1970-01-01' AS BIGINT) * 86400 + 36000) * 1000000)),
fact_d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY d, transaction_id ORDER BY source_priority,
           transaction_ts DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST, channel DESC NULLS LAST, merchant DESC NULLS LAST, status DESC NULLS LAST, source_system DESC NULLS LAST) AS rn
    FROM u) WHERE rn = 1),
acc_agg AS (SELECT d, customer_id, count(*) AS n, sum(CAST(balance AS DECIMAL(38,9))) AS bal
            FROM acc_d WHERE customer_id IS NOT NULL GROUP BY d, customer_id),
fact_agg AS (SELECT d, customer_id, max(transaction_ts) AS ts FROM fact_d
             WHERE customer_id IS NOT NULL GROUP BY d, customer_id)
SELECT c.d AS snapshot_date, c.customer_id, c.first_name || ' ' || c.last_name AS full_name, c.kyc_status,
       coalesce(a.n, 0) AS total_accounts, a.bal AS total_balance, f.ts AS last_transaction_ts
FROM cust_d c LEFT JOIN acc_agg a ON a.d = c.d AND a.customer_id = c.customer_id
     LEFT JOIN fact_agg f ON f.d = c.d AND f.customer_id = c.customer_id
