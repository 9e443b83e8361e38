SELECT
    ingest_date, count(*) AS row_count, count(*) FILTER (has_data_quality_issues) AS flagged_rows,
    count(*) - count(billing_date) AS null_date_rows, count(*) - count(outlet_id) AS orphan_rows,
    count(*) FILTER (ingest_date - billing_date > 7) AS late_rows
FROM typed_billing_rows LEFT JOIN gold_dim_outlet ON customer_id = outlet_id
GROUP BY ALL
