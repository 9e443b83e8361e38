SELECT
    time_bucket(INTERVAL 1 HOUR, captured_timestamp, TIMESTAMPTZ '2000-01-01 00:00:00+05:30') AS hour_start,
    upper(trim(orderchannel, ' ')) AS channel, count(DISTINCT orderid) AS orders
FROM accepted_order_sends
WHERE orderid IS NOT NULL AND captured_timestamp IS NOT NULL
GROUP BY ALL
