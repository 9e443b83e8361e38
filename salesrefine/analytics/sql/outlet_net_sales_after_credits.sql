SELECT *, invoiced_value - credited_value AS net_sales
FROM (
    SELECT
        coalesce(outlet.outlet_id, 'UNKNOWN') AS outlet_id, date_trunc('month', billing_date)::DATE AS sales_month,
        count(*) FILTER (billing_type = 'F2') AS invoice_lines, count(*) FILTER (billing_type = 'G2') AS credit_lines,
        coalesce(sum(net_value) FILTER (billing_type = 'F2'), 0)::DECIMAL(25, 2) AS invoiced_value,
        coalesce(sum(abs(net_value)) FILTER (billing_type = 'G2'), 0)::DECIMAL(25, 2) AS credited_value
    FROM current_billing_lines LEFT JOIN gold_dim_outlet AS outlet ON customer_id = outlet.outlet_id
    WHERE billing_type IN ('F2', 'G2')
    GROUP BY ALL
)
