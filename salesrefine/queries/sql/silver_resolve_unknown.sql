SELECT line.* REPLACE (coalesce(outlet_id, 'UNKNOWN') AS customer_id)
FROM silver_fact_billing AS line LEFT JOIN gold_dim_outlet ON customer_id = outlet_id
