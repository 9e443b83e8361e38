SELECT line.*
FROM billing_typed_lines AS line JOIN billing_duplicate_keys AS repeated
    ON line.billing_doc IS NOT DISTINCT FROM repeated.billing_doc
    AND line.line_item IS NOT DISTINCT FROM repeated.line_item
WHERE position = 1
