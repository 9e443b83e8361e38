SELECT product_id, material_code_raw, product_description, brand, category, list_price
FROM gold_dim_product ANTI JOIN silver_fact_billing ON product_id = material_id
