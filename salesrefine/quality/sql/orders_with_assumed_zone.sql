SELECT orderid, repid, deviceid, appversion, captured_at_raw, captured_timestamp
FROM silver_orders_clean
WHERE tz_was_assumed
