SELECT
    key_form, total_materials, materials_with_sales, total_materials - materials_with_sales AS materials_without_sales,
    billed_materials, billed_materials - materials_with_sales AS billed_not_in_master
FROM (
    SELECT
        'raw' AS key_form, count(DISTINCT material_code_raw) AS total_materials,
        count(DISTINCT material_id) FILTER (material_code_raw IS NOT NULL) AS materials_with_sales,
        count(DISTINCT material_id) AS billed_materials
    FROM gold_dim_product FULL JOIN silver_fact_billing ON material_code_raw = material_id
    UNION ALL
    SELECT
        'padded', count(DISTINCT product_id),
        count(DISTINCT material_id) FILTER (product_id IS NOT NULL), count(DISTINCT material_id)
    FROM gold_dim_product FULL JOIN silver_fact_billing ON product_id = material_id
)
