SELECT
    orderid, sapbillingdoc, deviceid, repid, outlet, orderlines, orderchannel, paymentterms, syncstatus,
    capturedat AS captured_at_raw, captured_timestamp, syncedat AS synced_at_raw, synced_timestamp, tz_was_assumed,
    appversion, ingest_date, source_file, ingest_timestamp
FROM accepted_order_sends
QUALIFY 1 = row_number() OVER (
    PARTITION BY orderid
    ORDER BY
        synced_timestamp DESC, ingest_timestamp DESC, sapbillingdoc DESC, deviceid DESC, repid DESC, outlet DESC,
        orderlines DESC, orderchannel DESC, paymentterms DESC, syncstatus DESC, capturedat DESC, syncedat DESC,
        appversion DESC, ingest_date DESC, source_file DESC
)
