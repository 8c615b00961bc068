-- Latest landed row per customer: greatest updated_at, then ingestion_date, then whole row (NULL lowest).
SELECT customer_id, first_name, last_name, date_of_birth, email, phone, kyc_status, created_at, updated_at, ingestion_date FROM (
  SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST,
         ingestion_date DESC NULLS LAST, customer_id DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST, date_of_birth DESC NULLS LAST, email DESC NULLS LAST, phone DESC NULLS LAST, kyc_status DESC NULLS LAST, created_at DESC NULLS LAST, updated_at DESC NULLS LAST, ingestion_date DESC NULLS LAST) AS rn
  FROM customer_changes) WHERE rn = 1
