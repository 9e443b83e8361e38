SELECT
    billing_doc, line_item, sum(sent)::BIGINT AS copies, count(*) AS versions,
    min(changed_date) AS first_changed_date, max(changed_date) AS last_changed_date,
    row_number() OVER (ORDER BY sum(sent) DESC, billing_doc NULLS FIRST, line_item NULLS FIRST) AS position
FROM (SELECT * EXCLUDE (ingest_timestamp, batch_id), count(*) AS sent FROM billing_typed_lines GROUP BY ALL)
GROUP BY billing_doc, line_item
HAVING sum(sent) > 1
