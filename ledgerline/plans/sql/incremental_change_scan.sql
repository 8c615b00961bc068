-- Transactions changed after 2025-10-01 10:00 UTC and no later than 2025-11-01 10:00 UTC.
SELECT * FROM txn_changes
WHERE updated_at > TIMESTAMPTZ '2025-10-01 10:00:00+00' AND updated_at <= TIMESTAMPTZ '2025-11-01 10:00:00+00'
