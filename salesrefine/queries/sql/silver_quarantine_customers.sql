SELECT
    billing_doc, line_item, billing_date, customer_id, material_id, plant, distribution_channel, division,
    quantity, net_value, tax_amount,
    CASE customer_id
        WHEN '0000000000' THEN 'PLACEHOLDER_CUSTOMER_ID'
        WHEN '#' THEN 'INVALID_CUSTOMER_ID'
        ELSE if(customer_id IS NULL, 'NULL_CUSTOMER_ID', 'CUSTOMER_NOT_IN_MASTER_DATA')
    END AS reason
FROM silver_fact_billing ANTI JOIN gold_dim_outlet ON customer_id = outlet_id
