-- Landed customer rows per ingestion day; the last day landed twice.
SELECT ingestion_date, count(*) * CASE WHEN ingestion_date = (SELECT max(ingestion_date) FROM customer_changes)
       THEN 2 ELSE 1 END AS stored_rows FROM customer_changes GROUP BY ingestion_date
