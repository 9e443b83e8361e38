SELECT DISTINCT orderid, sapbillingdoc, ingest_date
FROM sfa_orders AS send
WHERE orderid IS NOT NULL AND sapbillingdoc IS NOT NULL AND syncstatus <> 'PENDING' AND NOT EXISTS (
    SELECT 1 FROM sap_billing AS line
    WHERE trim(fkart, ' ') = 'F2' AND trim(vbeln, ' ') = sapbillingdoc AND abs(line.ingest_date - send.ingest_date) <= 7
)
