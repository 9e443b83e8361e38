SELECT *, raw_join_count - outlet_join_count AS difference
FROM (
    SELECT
        (SELECT count(*) FROM silver_fact_billing) AS invoice_rows,
        (SELECT count(*) FROM silver_fact_billing JOIN kna1_customer ON customer_id = kunnr) AS raw_join_count,
        (SELECT count(*) FROM silver_fact_billing JOIN gold_dim_outlet ON customer_id = outlet_id) AS outlet_join_count
)
