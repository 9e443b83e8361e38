SELECT *, CASE WHEN row_count = 0 THEN 'MISSING' WHEN row_count < recent_least THEN 'LOW' ELSE 'HIGH' END AS alert
FROM (
    SELECT ingest_date, row_count, min(compared) AS recent_least, max(compared) AS recent_most
    FROM (
        SELECT today.*, earlier.row_count AS compared
        FROM billing_landing_days AS today
        LEFT JOIN billing_landing_days AS earlier ON earlier.ingest_date < today.ingest_date
            AND dayofweek(earlier.ingest_date) = dayofweek(today.ingest_date) AND earlier.row_count > 0
        QUALIFY row_number() OVER (PARTITION BY today.ingest_date ORDER BY earlier.ingest_date DESC) <= 4
    )
    GROUP BY ALL
)
WHERE row_count = 0 OR 2 * row_count < recent_least OR row_count > 2 * recent_most
