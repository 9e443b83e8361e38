SELECT
    count(*) AS total_rows, count(DISTINCT batch_id) AS batch_count,
    count(DISTINCT floor(epoch(ingest_timestamp) / 86400)) AS ingest_dates,
    count(DISTINCT ingest_date) AS landing_dates,
    count(zzloyalty_id) AS rows_with_loyalty_id, count(zzpromo_code) AS rows_with_promo_code
FROM sap_billing
