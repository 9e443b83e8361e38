SELECT
    count(*) AS row_count, count(DISTINCT billing_doc) AS distinct_billing_docs,
    sum(quantity)::DECIMAL(25, 3) AS total_units, sum(net_value)::DECIMAL(25, 2) AS total_net_value
FROM silver_fact_billing
