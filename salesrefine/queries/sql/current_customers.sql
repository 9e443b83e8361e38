-- The latest undeleted row of each customer, other than one that uses the id of the UNKNOWN member.
SELECT * FROM silver_customer
WHERE deletion_flag IS DISTINCT FROM 'X' AND customer_id IS DISTINCT FROM 'UNKNOWN'
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id
    ORDER BY
        created_date DESC, ingest_timestamp DESC, client DESC, customer_name DESC, street_address DESC, city DESC,
        region DESC, account_group DESC, customer_tier DESC, area_type DESC, credit_limit DESC, cooler_count DESC,
        is_exclusive DESC, latitude DESC, longitude DESC, is_active DESC
)
