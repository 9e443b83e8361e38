SELECT step, row_count, removed, ((20000 * removed + raw) // nullif(2 * raw, 0) * 0.01)::DECIMAL(5, 2) AS removed_pct
FROM (
    SELECT
        step, row_count, max(row_count) OVER () AS raw,
        CASE WHEN place <= 4 THEN lag(row_count) OVER (ORDER BY place) - row_count END AS removed
    FROM (
        SELECT 1 AS place, 'raw' AS step, count(*) AS row_count FROM billing_typed_lines
        UNION ALL SELECT 2, 'exact_dedup', count(*) FROM (SELECT DISTINCT * FROM billing_typed_lines)
        UNION ALL SELECT 3, 'key_dedup', count(*) FROM ranked_billing_lines WHERE version = 1
        UNION ALL SELECT 4, 'test_exclusion', count(*) FROM current_billing_lines
        UNION ALL SELECT 5, 'invoices', count(*) FROM silver_fact_billing
        UNION ALL SELECT 6, 'credit_memos', count(*) FROM silver_fact_credit_memo
        UNION ALL SELECT 7, 'other_types', count(*) FROM current_billing_lines
            WHERE coalesce(billing_type, '') NOT IN ('F2', 'G2')
    )
)
