SELECT
    *, total_fact_rows - matched_rows AS orphaned_rows,
    ((20000 * matched_rows + total_fact_rows) // nullif(2 * total_fact_rows, 0) * 0.01)::DECIMAL(5, 2)
        AS join_coverage_pct,
    if(orphaned_rows = 0, 'PASS', 'FAIL') AS validation_status
FROM (
    SELECT 'before' AS stage, count(*) AS total_fact_rows, count(outlet_id) AS matched_rows
    FROM silver_fact_billing LEFT JOIN gold_dim_outlet ON customer_id = outlet_id
    UNION ALL
    SELECT 'after', count(*), count(outlet_id)
    FROM silver_resolve_unknown LEFT JOIN gold_dim_outlet ON customer_id = outlet_id
)
