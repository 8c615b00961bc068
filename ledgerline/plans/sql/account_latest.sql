-- Latest landed row per account: greatest updated_at, then ingestion_date, then whole row (NULL lowest).
SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST,
         ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn
  FROM account_changes) WHERE rn = 1
