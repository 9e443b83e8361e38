SELECT * RENAME (outlet_id AS customer_id, distinct_billing_docs AS transaction_count) FROM gold_fact_sales_daily
