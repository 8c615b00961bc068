-- Balance of every account from its latest row, dated 2026-01-01.
WITH acc_days AS (SELECT DISTINCT account_id, ingestion_date AS load_date FROM account_changes),
acc_states AS (
  SELECT load_date, account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (
    SELECT d.load_date, c.*, row_number() OVER (PARTITION BY d.account_id, d.load_date
           ORDER BY c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST, c.account_id DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.account_type DESC NULLS LAST, c.balance DESC NULLS LAST, c.currency DESC NULLS LAST, c.status DESC NULLS LAST, c.opened_date DESC NULLS LAST, c.created_at DESC NULLS LAST, c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST) AS rn
    FROM acc_days d JOIN account_changes c ON c.account_id = d.account_id AND c.ingestion_date <= d.load_date)
  WHERE rn = 1),
acc_marked AS (
  SELECT *, lag(account_type) OVER w AS p_account_type, lag(status) OVER w AS p_status, lag(customer_id) OVER w AS p_customer_id, row_number() OVER w AS k FROM acc_states
  WINDOW w AS (PARTITION BY account_id ORDER BY load_date)),
acc_starts AS (
  SELECT account_id, customer_id, account_type, currency, status, opened_date, make_timestamptz((CAST(load_date - DATE '1970-01-01' AS BIGINT) * 86400 + 36000) * 1000000) AS effective_start_ts
  FROM acc_marked WHERE k = 1 OR account_type IS DISTINCT FROM p_account_type OR status IS DISTINCT FROM p_status OR customer_id IS DISTINCT FROM p_customer_id),
acc_dim AS (
  SELECT sha256(concat_ws('|', 'account', CAST(account_id AS VARCHAR), CAST(epoch_us(effective_start_ts) AS VARCHAR))) AS account_sk,
         account_id, customer_id, account_type, currency, status, opened_date, effective_start_ts,
         coalesce(lead(effective_start_ts) OVER (PARTITION BY account_id ORDER BY effective_start_ts), make_timestamptz(253402214400000000)) AS effective_end_ts,
         lead(effective_start_ts) OVER (PARTITION BY account_id ORDER BY effective_start_ts) IS NULL AS is_current
  FROM acc_starts),
al2 AS (SELECT account_id, customer_id, account_type, balance, currency, status, opened_date, created_at, updated_at, ingestion_date FROM (SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST, account_id DESC NULLS LAST, customer_id DESC NULLS LAST, account_type DESC NULLS LAST, balance DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST, opened_date DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn FROM account_changes) WHERE rn = 1)
SELECT d.account_sk, a.account_id, a.customer_id, CAST(a.balance AS DECIMAL(38,9)) AS balance,
       DATE '2026-01-01' AS balance_date
FROM al2 a LEFT JOIN (SELECT account_id, account_sk FROM acc_dim WHERE is_current) d USING (account_id)
