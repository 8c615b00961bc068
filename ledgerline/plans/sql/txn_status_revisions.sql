-- Batch transactions whose first and final status differ.
WITH ranked AS (SELECT *,
    row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at ASC NULLS LAST, ingestion_date ASC NULLS LAST, transaction_id ASC NULLS FIRST, account_id ASC NULLS FIRST, transaction_type ASC NULLS FIRST, amount ASC NULLS FIRST, transaction_ts ASC NULLS FIRST, channel ASC NULLS FIRST, status ASC NULLS FIRST, created_at ASC NULLS FIRST, updated_at ASC NULLS FIRST, ingestion_date ASC NULLS FIRST) AS first_rn,
    row_number() OVER (PARTITION BY transaction_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, transaction_id DESC NULLS LAST, account_id DESC NULLS LAST, transaction_type DESC NULLS LAST, amount DESC NULLS LAST, transaction_ts DESC NULLS LAST, channel DESC NULLS LAST, status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS last_rn
  FROM txn_changes),
f AS (SELECT transaction_id, status AS first_status, updated_at AS first_at FROM ranked WHERE first_rn = 1),
l AS (SELECT transaction_id, status AS final_status, updated_at AS final_at FROM ranked WHERE last_rn = 1),
v AS (SELECT transaction_id, count(DISTINCT (transaction_id, account_id, transaction_type, amount, transaction_ts, channel, status, created_at, updated_at, ingestion_date)) AS versions FROM txn_changes GROUP BY transaction_id)
SELECT f.transaction_id, f.first_status, l.final_status, v.versions,
       CAST(floor((epoch_us(l.final_at) - epoch_us(f.first_at)) / 86400000000.0) AS BIGINT) AS days_to_revision
FROM f JOIN l USING (transaction_id) JOIN v USING (transaction_id)
WHERE f.first_status IS DISTINCT FROM l.final_status
