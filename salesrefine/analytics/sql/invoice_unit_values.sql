-- Value per unit, rounded half up to cents in whole-number arithmetic.
SELECT billing_doc, line_item, material_id, quantity, net_value, ((
    (200000 * net_value::DECIMAL(25, 2) + 1000 * quantity::DECIMAL(25, 3))::HUGEINT
    // (2000 * quantity::DECIMAL(25, 3))::HUGEINT
)::DECIMAL(25, 0) * 0.01)::DECIMAL(20, 2) AS unit_value
FROM silver_fact_billing
WHERE material_id IS NOT NULL AND quantity > 0 AND net_value > 0
