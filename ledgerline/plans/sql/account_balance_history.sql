-- Balance of every known account at each daily load.
WITH acc_days AS (SELECT DISTINCT account_id, ingestion_date AS load_date FROM account_changes),
acc_states AS (
  SELECT load_date, account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (
    SELECT d.load_date, c.*, row_number() OVER (PARTITION BY d.account_id, d.load_date
           ORDER BY c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST, c.account_id DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.account_type DESC NULLS LAST, c.balance DESC NULLS LAST, c.currency DESC NULLS LAST, c.status DESC NULLS LAST, c.opened_date DESC NULLS LAST, c.created_at DESC NULLS LAST, c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST) AS rn
    FROM acc_days d JOIN account_changes c ON c.account_id = d.account_id AND c.ingestion_date <= d.load_date)
  WHERE rn = 1),
loads AS (SELECT DISTINCT ingestion_date AS d FROM account_changes),
spans AS (SELECT *, lead(load_date) OVER (PARTITION BY account_id ORDER BY load_date) AS nxt FROM acc_states)
SELECT l.d AS balance_date, s.account_id, s.customer_id, CAST(s.balance AS DECIMAL(38,9)) AS balance
FROM spans s JOIN loads l ON l.d >= s.load_date AND (s.nxt IS NULL OR l.d < s.nxt)
