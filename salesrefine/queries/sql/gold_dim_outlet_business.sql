SELECT
    customer_id AS outlet_id, customer_name AS outlet_name, street_address AS address, city, region,
    account_group AS zone, customer_tier AS tier, area_type AS location_type, created_date AS onboarded_date,
    credit_limit, cooler_count AS active_promos_count, is_exclusive AS loyalty_status, latitude, longitude, is_active
FROM current_customers
UNION ALL BY NAME
SELECT 'UNKNOWN' AS outlet_id, 'Unknown/Unresolved Outlet' AS outlet_name, 'Unknown' AS city, 'Unknown' AS region
