SELECT
    source_file, row_num, trim(col_00, ' ') AS distributor_code, trim(col_01, ' ') AS region,
    try_cast(regexp_extract(col_02, '^ *([+-]?\d+) *$', 1) AS INTEGER) AS fleet_size,
    (0.01 * try_cast(
        regexp_extract(replace(replace(col_03, '%', ''), ',', '.'), '^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1)
        AS DECIMAL(5, 2)
    ))::DECIMAL(5, 4) AS service_level_pct,
    try_strptime(regexp_extract(col_04, '^\d\d/\d\d/\d{4}$'), '%d/%m/%Y')::DATE AS contract_signed_date,
    trim(col_05, ' ') AS notes
FROM distributor_sheet
WHERE row_num > 5 AND NOT regexp_matches(col_00, '^($|TOTAL|Source:)')
