SELECT
    billing_doc, line_item, customer_id, reason, net_value, count(DISTINCT outlet_id) AS candidates,
    CASE WHEN count(DISTINCT outlet_id) = 1 THEN min(outlet_id) END AS suggested_outlet_id
FROM silver_quarantine_customers
LEFT JOIN silver_orders_clean ON billing_doc = sapbillingdoc
LEFT JOIN gold_dim_outlet ON trim(outlet, ' ') = outlet_id AND outlet_id <> 'UNKNOWN'
GROUP BY ALL
