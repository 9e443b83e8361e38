SELECT number + 1 AS first_missing, following - 1 AS last_missing, following - number - 1 AS missing_documents
FROM (
    SELECT number, lead(number) OVER (PARTITION BY number // 1000000000 ORDER BY number) AS following
    FROM (SELECT DISTINCT try_cast(regexp_extract(vbeln, '^ *(\d{10}) *$', 1) AS BIGINT) AS number FROM sap_billing)
)
WHERE following > number + 1
