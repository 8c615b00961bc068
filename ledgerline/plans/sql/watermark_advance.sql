-- Watermarks after a successful extract at 2025-12-01 10:00 UTC.
SELECT table_name, is_active,
       CASE WHEN is_active AND table_name IN ('customer_changes', 'account_changes', 'txn_changes')
            THEN TIMESTAMPTZ '2025-12-01 10:00:00+00' ELSE last_success_ts END AS last_success_ts
FROM cdc_state
