SELECT
    customer_id AS outlet_id, customer_name AS outlet_name, street_address, city, coalesce(province, region) AS region,
    customer_tier, area_type, account_group, created_date, credit_limit, cooler_count, is_exclusive, latitude, longitude
FROM current_customers LEFT JOIN region_spellings ON lower(region) = spelling
UNION ALL BY NAME
SELECT 'UNKNOWN' AS outlet_id, 'Unknown/Unresolved Outlet' AS outlet_name, 'Unknown' AS city, 'Unknown' AS region
