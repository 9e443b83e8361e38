SELECT
    date_trunc('month', billed)::DATE AS billing_month, count(*) AS line_count,
    count(*) FILTER (first_landed - billed <= 1) AS landed_by_day_1,
    count(*) FILTER (first_landed - billed <= 7) AS landed_by_day_7,
    count(*) FILTER (first_landed - billed <= 30) AS landed_by_day_30,
    count(*) FILTER (last_landed > first_landed) AS sent_again_later,
    max(last_landed - billed)::INTEGER AS days_until_last_send
FROM (
    SELECT min(billing_date) AS billed, min(ingest_date) AS first_landed, max(ingest_date) AS last_landed
    FROM typed_billing_rows
    GROUP BY billing_doc, line_item
)
WHERE billed IS NOT NULL
GROUP BY ALL
