SELECT *, ((20000 * null_count + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2) AS null_pct
FROM (
    SELECT column_name, total_rows, total_rows - filled AS null_count
    FROM (
        SELECT count(*) AS total_rows, count(COLUMNS([
            'billing_date', 'created_date', 'changed_date', 'quantity', 'net_value', 'tax_amount',
            'unit_of_measure', 'currency'
        ]))
        FROM silver_fact_billing
    ) UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (total_rows))))
)
