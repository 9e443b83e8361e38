SELECT *, CASE WHEN fleet_size > 0 THEN (sign(total_net_value) * (
    ((200 * abs(total_net_value))::HUGEINT + fleet_size) // (2 * fleet_size::BIGINT)
)::DECIMAL(25, 0) * 0.01)::DECIMAL(25, 2) END AS value_per_vehicle
FROM (
    SELECT
        coalesce(listed.distributor_code, 'UNKNOWN') AS distributor_code,
        date_trunc('month', billing_date)::DATE AS sales_month, region, fleet_size, service_level_pct,
        count(*) AS line_count, count(DISTINCT customer_id) AS customers,
        sum(net_value)::DECIMAL(25, 2) AS total_net_value
    FROM silver_fact_billing LEFT JOIN (
        SELECT DISTINCT ON (distributor_code) * FROM gold_dim_distributor
        WHERE distributor_code <> 'UNKNOWN'
        ORDER BY source_file DESC, row_num DESC
    ) AS listed ON vendor_id = listed.distributor_code
    GROUP BY ALL
)
