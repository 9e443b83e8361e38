SELECT DISTINCT
    product_id, material_code_raw, product_description, brand, category,
    EXISTS (SELECT 1 FROM silver_fact_billing WHERE material_id = material_code_raw) AS sold_under_raw_key,
    EXISTS (SELECT 1 FROM silver_fact_billing WHERE material_id = product_id) AS sold_under_padded_key
FROM gold_dim_product
