SELECT table_name, figure.key AS metric, figure.value::DECIMAL(28, 3) AS value
FROM (
    SELECT 'fact_billing' AS table_name, MAP {
        'row_count': count(*), 'unique_customers': count(DISTINCT customer_id),
        'unique_materials': count(DISTINCT material_id), 'total_net_value': sum(net_value)::DECIMAL(28, 3),
        'distinct_billing_docs': count(DISTINCT billing_doc), 'total_units': sum(quantity)::DECIMAL(28, 3)
    } AS figures FROM silver_resolve_unknown
    UNION ALL SELECT 'fact_credit_memo', MAP {
        'row_count': count(*), 'unique_customers': count(DISTINCT customer_id),
        'unique_materials': count(DISTINCT material_id), 'total_net_value': sum(net_value)::DECIMAL(28, 3)
    } FROM silver_fact_credit_memo
    UNION ALL SELECT 'kna1_customer', MAP {
        'row_count': count(*), 'active_customers': count(*) FILTER (is_active)
    } FROM silver_customer
    UNION ALL SELECT 'mara_material', MAP {
        'row_count': count(*), 'unique_brands': count(DISTINCT brand), 'unique_categories': count(DISTINCT category)
    } FROM silver_material
    UNION ALL SELECT 'dim_product', MAP {'row_count': count(*)} FROM gold_dim_product
    UNION ALL SELECT 'dim_distributor', MAP {'row_count': count(*)} FROM gold_dim_distributor
    UNION ALL SELECT 'sfa_orders_clean', MAP {'row_count': count(*)} FROM silver_orders_clean
    UNION ALL SELECT 'quarantine_unresolved_customer', MAP {'row_count': count(*)} FROM silver_quarantine_customers
), unnest(map_entries(figures)) AS entries (figure)
