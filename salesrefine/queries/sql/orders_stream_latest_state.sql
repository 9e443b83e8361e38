SELECT
    latest.orderid, sapbillingdoc, repid, outlet, paymentterms, syncstatus, captured_timestamp, synced_timestamp,
    tz_was_assumed, sends
FROM silver_orders_clean AS latest
JOIN (SELECT orderid, count(*) AS sends FROM accepted_order_sends GROUP BY ALL) AS counted
    ON latest.orderid IS NOT DISTINCT FROM counted.orderid
