-- The sends that are not pending, with their times as instants.
SELECT
    *,
    instants[1] AS captured_timestamp, instants[2] AS synced_timestamp,
    coalesce(NOT regexp_matches(capturedat, '(Z|[+-]\d\d:\d\d)$'), false) AS tz_was_assumed
FROM (
    SELECT *, list_transform([[capturedat, '+05:30'], [syncedat, 'Z']], lambda time: try_cast(CASE
        WHEN regexp_full_match(time[1], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)')
            THEN time[1]
        WHEN regexp_full_match(time[1], '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?')
            THEN time[1] || time[2]
    END AS TIMESTAMPTZ)) AS instants
    FROM sfa_orders
    WHERE syncstatus <> 'PENDING'
)
