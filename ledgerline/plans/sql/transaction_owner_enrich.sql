-- Latest batch transactions with the owner from the account's latest row; unknown accounts drop.
WITH t AS (SELECT transaction_id, account_id, transaction_type, amount, transaction_ts, channel, status, created_at, updated_at, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST,
         ingestion_date DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn
  FROM txn_changes) WHERE rn = 1),
a AS (SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
         ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn
  FROM account_changes) WHERE rn = 1)
SELECT t.transaction_id, t.account_id, a.customer_id, t.transaction_type,
       CAST(t.amount AS DECIMAL(38,9)) AS amount, t.channel, t.status, t.transaction_ts
FROM t JOIN a ON t.account_id = a.account_id
