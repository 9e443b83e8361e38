SELECT
    count(*) AS total_orders, count(*) - count(sapbillingdoc) AS null_billing_doc_count,
    count(sapbillingdoc) AS has_billing_doc_count,
    count(DISTINCT orderid) FILTER (billing_doc IS NOT NULL) AS matched_orders,
    has_billing_doc_count - matched_orders AS unmatched_orders
FROM silver_orders_clean
LEFT JOIN (SELECT DISTINCT billing_doc FROM silver_fact_billing) ON sapbillingdoc = billing_doc
