SELECT
    trim(matnr, ' ') AS material_id, trim(maktx, ' ') AS material_description, trim(matkl, ' ') AS material_group,
    trim(meins, ' ') AS base_unit_of_measure, trim(zzbrand, ' ') AS brand, trim(zzcategory, ' ') AS category,
    try_cast(numbers[1] AS DECIMAL(5, 2)) AS abv_percentage,
    try_cast(regexp_extract(zzpackml, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS pack_ml,
    upper(trim(zzpacktype, ' ')) AS pack_type,
    try_cast(regexp_extract(zzunitscase, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS units_per_case,
    try_cast(numbers[2] AS DECIMAL(15, 2)) AS list_price,
    CASE
        WHEN regexp_full_match(zzlaunchdate, '\d{8}') THEN try_strptime(zzlaunchdate, '%Y%m%d')
        WHEN regexp_full_match(zzlaunchdate, '\d\d\.\d\d\.\d{4}') THEN try_strptime(zzlaunchdate, '%d.%m.%Y')
        WHEN regexp_full_match(zzlaunchdate, '\d{4}-\d\d-\d\d') THEN try_strptime(zzlaunchdate, '%Y-%m-%d')
    END::DATE AS launch_date,
    ingest_timestamp, batch_id
FROM (
    SELECT *, list_transform([zzabv, zzlistprice], lambda text:
        regexp_extract(replace(replace(text, '.', ''), ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
    ) AS numbers
    FROM mara_material
)
