-- Raw billing with typed, normalised values, and the day on which each row landed.
SELECT
    trim(mandt, ' ') AS client, trim(vbeln, ' ') AS billing_doc, trim(posnr, ' ') AS line_item,
    trim(fkart, ' ') AS billing_type, days[1] AS billing_date, days[2] AS created_date, days[3] AS changed_date,
    trim(kunnr, ' ') AS customer_id, repeat('0', 18 - length(trim(matnr, ' '))) || trim(matnr, ' ') AS material_id,
    trim(werks, ' ') AS plant, trim(vtweg, ' ') AS distribution_channel, trim(spart, ' ') AS division,
    trim(lifnr, ' ') AS vendor_id,
    try_cast(numbers[1] AS DECIMAL(15, 3)) AS quantity,
    nullif(upper(trim(vrkme, ' ')), '') AS unit_of_measure,
    try_cast(numbers[2] AS DECIMAL(15, 2)) AS net_value,
    try_cast(numbers[3] AS DECIMAL(15, 2)) AS tax_amount,
    CASE upper(trim(waerk, ' ')) WHEN 'RS.' THEN 'LKR' ELSE upper(trim(waerk, ' ')) END AS currency,
    try_cast(numbers[4] AS DECIMAL(15, 2)) AS unit_price,
    try_cast(numbers[5] AS DECIMAL(5, 2)) AS discount_pct,
    trim(zterm, ' ') AS payment_terms, upper(trim(zzordchan, ' ')) AS order_channel,
    trim(zzloyalty_id, ' ') AS loyalty_id, trim(zzpromo_code, ' ') AS promo_code,
    coalesce(
        billing_date IS NULL AND trim(fkdat, ' ') <> ''
        OR created_date IS NULL AND trim(erdat, ' ') <> ''
        OR changed_date IS NULL AND trim(aedat, ' ') <> ''
        OR quantity IS NULL AND trim(fkimg, ' ') <> ''
        OR net_value IS NULL AND trim(netwr, ' ') <> ''
        OR tax_amount IS NULL AND trim(mwsbp, ' ') <> '' AND mwsbp NOT IN ('#N/A', 'NULL', '-', 'n/a')
        OR unit_price IS NULL AND trim(zzunitprice, ' ') <> ''
        OR discount_pct IS NULL AND trim(zzdiscpct, ' ') <> '',
        false
    ) AS has_data_quality_issues,
    ingest_timestamp, batch_id, ingest_date
FROM (
    SELECT
        *,
        list_transform([fkdat, erdat, aedat], lambda text: CASE
            WHEN regexp_full_match(text, '\d{8}') THEN try_strptime(text, '%Y%m%d')
            WHEN regexp_full_match(text, '\d\d\.\d\d\.\d{4}') THEN try_strptime(text, '%d.%m.%Y')
            WHEN regexp_full_match(text, '\d{4}-\d\d-\d\d') THEN try_strptime(text, '%Y-%m-%d')
        END::DATE) AS days,
        list_transform([fkimg, netwr, mwsbp, zzunitprice, zzdiscpct], lambda text:
            regexp_extract(replace(replace(text, '.', ''), ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
        ) AS numbers
    FROM sap_billing
)
