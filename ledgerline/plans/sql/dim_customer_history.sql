-- Customer versions replayed over every daily load.
WITH cust_days AS (SELECT DISTINCT customer_id, ingestion_date AS load_date FROM customer_changes),
cust_states AS (
  SELECT load_date, customer_id, first_name, last_name, date_of_birth, email, phone, kyc_status, created_at, updated_at, ingestion_date FROM (
    SELECT d.load_date, c.*, row_number() OVER (PARTITION BY d.customer_id, d.load_date
           ORDER BY c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.date_of_birth DESC NULLS LAST, c.email DESC NULLS LAST, c.phone DESC NULLS LAST, c.kyc_status DESC NULLS LAST, c.created_at DESC NULLS LAST, c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST) AS rn
    FROM cust_days d JOIN customer_changes c ON c.customer_id = d.customer_id AND c.ingestion_date <= d.load_date)
  WHERE rn = 1),
cust_marked AS (
  SELECT *, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(email) OVER w AS p_email, lag(phone) OVER w AS p_phone, lag(kyc_status) OVER w AS p_kyc_status, row_number() OVER w AS k FROM cust_states
  WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)),
cust_starts AS (
  SELECT customer_id, first_name, last_name, date_of_birth, email, phone, kyc_status, make_timestamptz((CAST(load_date - DATE '1970-01-01' AS BIGINT) * 86400 + 36000) * 1000000) AS effective_start_ts
  FROM cust_marked WHERE k = 1 OR first_name IS DISTINCT FROM p_first_name OR last_name IS DISTINCT FROM p_last_name OR email IS DISTINCT FROM p_email OR phone IS DISTINCT FROM p_phone OR kyc_status IS DISTINCT FROM p_kyc_status),
cust_dim AS (
  SELECT sha256(concat_ws('|', 'customer', CAST(customer_id AS VARCHAR), CAST(epoch_us(effective_start_ts) AS VARCHAR))) AS customer_sk,
         customer_id, first_name, last_name, date_of_birth, email, phone, kyc_status, effective_start_ts,
         coalesce(lead(effective_start_ts) OVER (PARTITION BY customer_id ORDER BY effective_start_ts), make_timestamptz(253402214400000000)) AS effective_end_ts,
         lead(effective_start_ts) OVER (PARTITION BY customer_id ORDER BY effective_start_ts) IS NULL AS is_current
  FROM cust_starts)
SELECT * FROM cust_dim
