-- Whether tracked customer attributes changed at each of the customer's loads.
WITH cust_days AS (SELECT DISTINCT customer_id, ingestion_date AS load_date FROM customer_changes),
cust_states AS (
  SELECT load_date, customer_id, first_name, last_name, date_of_birth, email, phone, kyc_status, created_at, updated_at, ingestion_date FROM (
    SELECT d.load_date, c.*, row_number() OVER (PARTITION BY d.customer_id, d.load_date
           ORDER BY c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST, c.customer_id DESC NULLS LAST, c.first_name DESC NULLS LAST, c.last_name DESC NULLS LAST, c.date_of_birth DESC NULLS LAST, c.email DESC NULLS LAST, c.phone DESC NULLS LAST, c.kyc_status DESC NULLS LAST, c.created_at DESC NULLS LAST, c.updated_at DESC NULLS LAST, c.ingestion_date DESC NULLS LAST) AS rn
    FROM cust_days d JOIN customer_changes c ON c.customer_id = d.customer_id AND c.ingestion_date <= d.load_date)
  WHERE rn = 1)
SELECT customer_id, load_date, CASE WHEN lag(load_date) OVER w IS NULL THEN NULL ELSE (first_name IS DISTINCT FROM lag(first_name) OVER w OR last_name IS DISTINCT FROM lag(last_name) OVER w OR email IS DISTINCT FROM lag(email) OVER w OR phone IS DISTINCT FROM lag(phone) OVER w OR kyc_status IS DISTINCT FROM lag(kyc_status) OVER w) END AS changed
FROM cust_states WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)
