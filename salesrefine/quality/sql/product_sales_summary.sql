SELECT
    product.*, count(billing_doc) AS sales_transactions,
    coalesce(sum(quantity), 0)::DECIMAL(25, 3) AS total_quantity_sold,
    coalesce(sum(net_value), 0)::DECIMAL(25, 2) AS total_sales_value
FROM (SELECT DISTINCT product_id, material_code_raw, product_description, brand, category FROM gold_dim_product)
    AS product
LEFT JOIN silver_fact_billing ON product_id = material_id
GROUP BY ALL
