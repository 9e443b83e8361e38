SELECT *, actual_rows - expected_rows AS difference, difference = 0 AS passed
FROM (
    SELECT 'bronze' AS layer, 249340::BIGINT AS expected_rows, count(*) AS actual_rows FROM sap_billing
    UNION ALL SELECT 'silver', 241096, count(*) FROM silver_resolve_unknown
    UNION ALL SELECT 'gold', 241050, count(*) FROM gold_fact_sales_daily
)
