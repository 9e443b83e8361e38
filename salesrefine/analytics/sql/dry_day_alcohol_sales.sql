SELECT
    billing_date, customer_id AS outlet_id, count(*) AS line_count,
    count(DISTINCT billing_doc) AS distinct_billing_docs,
    sum(quantity)::DECIMAL(25, 3) AS total_units, sum(net_value)::DECIMAL(25, 2) AS total_net_value
FROM silver_resolve_unknown
WHERE billing_date IN (SELECT calendar_date FROM gold_dim_date WHERE is_dry_day)
    AND material_id IN (
        SELECT repeat('0', 18 - length(material_id)) || material_id FROM silver_material WHERE abv_percentage > 0
    )
GROUP BY ALL
