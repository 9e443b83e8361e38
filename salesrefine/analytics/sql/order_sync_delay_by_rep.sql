SELECT
    * EXCLUDE (delays),
    delays[(len(delays) + 1) // 2] AS median_delay_s, delays[(95 * len(delays) + 99) // 100] AS p95_delay_s,
    delays[-1] AS max_delay_s
FROM (
    SELECT
        repid, count(*) AS orders, count(*) FILTER (tz_was_assumed) AS tz_assumed_orders,
        count(*) FILTER (delay < 0) AS negative_delays, count(*) FILTER (delay > 86400) AS late_orders,
        list(delay ORDER BY delay) FILTER (delay >= 0) AS delays
    FROM (
        SELECT *, (floor(epoch(synced_timestamp)) - floor(epoch(captured_timestamp)))::BIGINT AS delay
        FROM silver_orders_clean
    )
    GROUP BY repid
)
