SELECT * EXCLUDE (ingest_date) FROM typed_billing_rows
