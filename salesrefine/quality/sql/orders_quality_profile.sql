SELECT
    count(DISTINCT orderid) AS unique_orders, count(*) AS total_records,
    total_records - unique_orders AS duplicate_count,
    count(*) FILTER (syncstatus = 'SYNCED') AS synced_count,
    count(*) FILTER (syncstatus = 'PENDING') AS pending_count,
    count(syncstatus) - synced_count - pending_count AS other_status_count,
    count(*) FILTER (regexp_matches(capturedat, '[+-]\d\d:\d\d$')) AS has_tz_offset,
    count(capturedat) - has_tz_offset AS missing_tz_offset
FROM sfa_orders
