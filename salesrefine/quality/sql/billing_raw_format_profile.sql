SELECT
    column_name, regexp_replace(regexp_replace(text, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
    count(*) AS row_count, count(DISTINCT text) AS distinct_values, min(text) AS example
FROM sap_billing
UNPIVOT INCLUDE NULLS (
    text FOR column_name IN (fkdat, erdat, aedat, matnr, fkimg, netwr, mwsbp, zzunitprice, zzdiscpct)
)
GROUP BY ALL
