SELECT
    * EXCLUDE (cents, month_cents),
    (sign(cents) * sign(month_cents) * (
        (20000 * abs(cents) + abs(month_cents)) // nullif(2 * abs(month_cents), 0)
    )::DECIMAL(25, 0) * 0.01)::DECIMAL(25, 2) AS pct_of_month
FROM (
    SELECT *, (100 * total_net_value)::HUGEINT AS cents, sum(cents) OVER (PARTITION BY sales_month) AS month_cents
    FROM (
        SELECT
            date_trunc('month', billing_date)::DATE AS sales_month, region, coalesce(least_brand, 'Unknown') AS brand,
            sum(quantity)::DECIMAL(25, 3) AS total_units, sum(net_value)::DECIMAL(25, 2) AS total_net_value,
            count(DISTINCT billing_doc) AS distinct_billing_docs, count(DISTINCT customer_id) AS outlets
        FROM silver_resolve_unknown
        JOIN gold_dim_outlet ON customer_id = outlet_id
        LEFT JOIN (SELECT product_id, min(trim(brand, ' ')) AS least_brand FROM gold_dim_product GROUP BY ALL)
            ON material_id = product_id
        GROUP BY ALL
    )
)
