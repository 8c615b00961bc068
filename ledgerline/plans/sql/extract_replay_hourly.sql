-- Rows landed by each hourly extract from 2024-01-01 01:00 to 2026-01-01 00:00 UTC.
WITH r AS (
  SELECT transaction_id,
         greatest(to_timestamp(ceil(epoch_us(updated_at) / 3600000000.0) * 3600),
                  TIMESTAMPTZ '2024-01-01 01:00:00+00') AS run_ts
  FROM txn_changes
  WHERE updated_at IS NOT NULL AND updated_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00')
SELECT run_ts, count(*) AS landed_rows, count(DISTINCT transaction_id) AS distinct_ids
FROM r GROUP BY run_ts
