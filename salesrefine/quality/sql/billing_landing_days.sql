-- Every day from the first landing to the last, with the billing rows that landed on it.
SELECT day::DATE AS ingest_date, count(sap_billing.ingest_date) AS row_count
FROM (SELECT unnest(generate_series(min(ingest_date), max(ingest_date), INTERVAL 1 DAY)) AS day FROM sap_billing)
LEFT JOIN sap_billing ON sap_billing.ingest_date = day
GROUP BY day
