-- The outlet dimension is worked out anew as of every load that had a row for the outlet.
SELECT version.*, valid_from, lead(valid_from) OVER (PARTITION BY version.outlet_id ORDER BY valid_from) AS valid_to
FROM (
    SELECT version, valid_from
    FROM (
        SELECT loads.ingest_timestamp AS valid_from, struct_pack(
            outlet_id := seen.customer_id, outlet_name := customer_name, street_address, city,
            region := coalesce(province, region), customer_tier, area_type, account_group, created_date,
            credit_limit, cooler_count, is_exclusive, latitude, longitude
        ) AS version
        FROM (SELECT DISTINCT customer_id, ingest_timestamp FROM silver_customer) AS loads
        JOIN silver_customer AS seen
            ON seen.customer_id IS NOT DISTINCT FROM loads.customer_id
            AND seen.ingest_timestamp <= loads.ingest_timestamp
        LEFT JOIN region_spellings ON lower(region) = spelling
        WHERE deletion_flag IS DISTINCT FROM 'X' AND seen.customer_id IS DISTINCT FROM 'UNKNOWN'
        QUALIFY 1 = row_number() OVER (
            PARTITION BY loads.customer_id, loads.ingest_timestamp
            ORDER BY
                created_date DESC, seen.ingest_timestamp DESC, client DESC, customer_name DESC, street_address DESC,
                city DESC, region DESC, account_group DESC, customer_tier DESC, area_type DESC, credit_limit DESC,
                cooler_count DESC, is_exclusive DESC, latitude DESC, longitude DESC
        )
    )
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY version.outlet_id ORDER BY valid_from)
)
