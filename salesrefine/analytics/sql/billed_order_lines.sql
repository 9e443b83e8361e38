-- The lines, as a list of JSON objects, of the clean orders that became invoices.
SELECT sapbillingdoc AS billing_doc, items
FROM (
    SELECT sapbillingdoc, CASE WHEN json_valid(orderlines) THEN try_cast(orderlines::JSON AS JSON[]) END AS items
    FROM silver_orders_clean
    WHERE sapbillingdoc IN (SELECT billing_doc FROM silver_fact_billing)
)
WHERE len(list_filter(items, lambda item: json_type(item) = 'OBJECT')) = len(items)
