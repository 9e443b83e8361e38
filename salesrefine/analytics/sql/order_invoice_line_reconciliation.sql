SELECT
    billing_doc, material_id,
    coalesce(ordered.quantity, 0)::DECIMAL(25, 3) AS ordered_quantity,
    coalesce(billed.quantity, 0)::DECIMAL(25, 3) AS billed_quantity,
    CASE
        WHEN billed.lines IS NULL THEN 'NOT_BILLED'
        WHEN ordered.lines IS NULL THEN 'NOT_ORDERED'
        WHEN billed_quantity = ordered_quantity THEN 'MATCH'
        ELSE if(billed_quantity < ordered_quantity, 'SHORT', 'OVER')
    END AS status
FROM (
    SELECT billing_doc, repeat('0', 18 - length(sku)) || sku AS material_id, sum(qty) AS quantity, count(*) AS lines
    FROM (
        SELECT billing_doc, trim(item ->> 'sku', ' ') AS sku, CASE
            WHEN json_type(item -> 'qty') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN try_cast(item ->> 'qty' AS DECIMAL(25, 3))
        END AS qty
        FROM (SELECT billing_doc, unnest(items) AS item FROM billed_order_lines)
    )
    GROUP BY ALL
) AS ordered
FULL JOIN (
    SELECT billing_doc, material_id, sum(quantity) AS quantity, count(*) AS lines
    FROM silver_fact_billing SEMI JOIN billed_order_lines USING (billing_doc)
    GROUP BY ALL
) AS billed USING (billing_doc, material_id)
WHERE material_id IS NOT NULL
