SELECT
    billing_date, plant, count(*) AS line_count,
    sum(quantity)::DECIMAL(25, 3) AS total_units, sum(net_value)::DECIMAL(25, 2) AS total_net_value
FROM silver_fact_billing
GROUP BY ALL
