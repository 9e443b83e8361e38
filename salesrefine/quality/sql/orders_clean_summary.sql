SELECT
    count(*) AS total_orders, count(DISTINCT repid) AS unique_reps,
    count(*) FILTER (tz_was_assumed) AS tz_assumed_count,
    min(captured_timestamp) AS earliest_order, max(captured_timestamp) AS latest_order
FROM silver_orders_clean
