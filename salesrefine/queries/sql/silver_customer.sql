SELECT
    trim(mandt, ' ') AS client, trim(kunnr, ' ') AS customer_id, trim(name1, ' ') AS customer_name,
    trim(stras, ' ') AS street_address, trim(ort01, ' ') AS city, trim(regio, ' ') AS region,
    trim(ktokd, ' ') AS account_group, trim(zztier, ' ') AS customer_tier, trim(zzareatype, ' ') AS area_type,
    CASE
        WHEN regexp_full_match(erdat, '\d{8}') THEN try_strptime(erdat, '%Y%m%d')
        WHEN regexp_full_match(erdat, '\d\d\.\d\d\.\d{4}') THEN try_strptime(erdat, '%d.%m.%Y')
        WHEN regexp_full_match(erdat, '\d{4}-\d\d-\d\d') THEN try_strptime(erdat, '%Y-%m-%d')
    END::DATE AS created_date,
    try_cast(
        regexp_extract(replace(replace(klimk, '.', ''), ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
        AS DECIMAL(15, 2)
    ) AS credit_limit,
    try_cast(regexp_extract(zzcoolers, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS cooler_count,
    trim(zzexclusive, ' ') AS is_exclusive,
    try_cast(regexp_extract(zzlat, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(10, 7)) AS latitude,
    try_cast(regexp_extract(zzlon, '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1) AS DECIMAL(10, 7)) AS longitude,
    coalesce(trim(loevm, ' '), '') = '' AS is_active, trim(loevm, ' ') AS deletion_flag,
    ingest_timestamp, batch_id
FROM kna1_customer
