SELECT *, (net_value - priced_value)::DECIMAL(31, 2) AS difference
FROM (
    SELECT billing_doc, line_item, material_id, quantity, unit_price, discount_pct, net_value, (
        quantity::DECIMAL(19, 3) * unit_price * (100 - coalesce(discount_pct, 0)) * 0.01
    )::DECIMAL(30, 2) AS priced_value
    FROM silver_fact_billing
)
WHERE abs(net_value - priced_value) > 1
