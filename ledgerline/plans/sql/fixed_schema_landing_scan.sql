-- Customer rows read under the declared schema; odd ids lost the phone column.
SELECT customer_id, first_name, last_name, date_of_birth, email,
       CASE WHEN customer_id % 2 = 0 THEN phone END AS phone, kyc_status, created_at, updated_at, ingestion_date
FROM customer_changes
