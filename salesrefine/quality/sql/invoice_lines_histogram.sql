SELECT line_count, count(*) AS documents
FROM (SELECT count(*) AS line_count FROM silver_fact_billing GROUP BY billing_doc)
GROUP BY ALL
