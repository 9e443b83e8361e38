SELECT
    *, EXISTS (SELECT 1 FROM gold_dim_product WHERE product_id = material_id) AS in_master,
    row_number() OVER (ORDER BY try_cast(regexp_extract(material_id, '^\d{18}$') AS BIGINT), material_id) AS position
FROM (SELECT material_id, count(*) AS transaction_count FROM silver_fact_billing GROUP BY ALL)
