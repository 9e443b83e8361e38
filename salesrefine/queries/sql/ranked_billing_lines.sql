-- Typed lines with their rank among the versions of their line; 1 is the latest.
SELECT *, row_number() OVER (
    PARTITION BY billing_doc, line_item
    ORDER BY
        changed_date DESC, ingest_timestamp DESC, client DESC, billing_type DESC, billing_date DESC,
        created_date DESC, customer_id DESC, material_id DESC, plant DESC, distribution_channel DESC,
        division DESC, vendor_id DESC, quantity DESC, unit_of_measure DESC, net_value DESC, tax_amount DESC,
        currency DESC, unit_price DESC, discount_pct DESC, payment_terms DESC, order_channel DESC,
        loyalty_id DESC, promo_code DESC, has_data_quality_issues DESC, batch_id DESC
) AS version
FROM billing_typed_lines
