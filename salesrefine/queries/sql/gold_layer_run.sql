SELECT
    'fact_sales_daily' AS table_name, count(*) AS row_count,
    sum(total_units)::DECIMAL(35, 3) AS total_units, sum(total_net_value)::DECIMAL(35, 2) AS total_net_value
FROM gold_fact_sales_daily
UNION ALL SELECT 'dim_outlet', count(*), NULL, NULL FROM gold_dim_outlet
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM gold_dim_product
UNION ALL SELECT 'dim_distributor', count(*), NULL, NULL FROM gold_dim_distributor
UNION ALL SELECT 'dim_date', count(*), NULL, NULL FROM gold_dim_date
