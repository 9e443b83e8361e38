SELECT
    billing_date, customer_id AS outlet_id, material_id, sum(quantity)::DECIMAL(25, 3) AS total_units,
    sum(net_value)::DECIMAL(25, 2) AS total_net_value, count(DISTINCT billing_doc) AS distinct_billing_docs
FROM silver_resolve_unknown
GROUP BY ALL
