SELECT stage, total_rows, unique_rows, total_rows - unique_rows AS exact_duplicates, duplicate_keys
FROM (
    SELECT
        'typed' AS stage, count(*) AS total_rows, count(DISTINCT line) AS unique_rows,
        (SELECT count(*) FROM billing_duplicate_keys) AS duplicate_keys
    FROM billing_typed_lines AS line
    UNION ALL
    SELECT 'invoices', count(*), count(DISTINCT line), (
        SELECT count(*) FROM (SELECT 1 FROM silver_fact_billing GROUP BY billing_doc, line_item HAVING count(*) > 1)
    )
    FROM silver_fact_billing AS line
)
