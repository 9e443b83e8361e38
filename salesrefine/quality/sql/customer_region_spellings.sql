SELECT
    regio, count(*) AS row_count,
    coalesce(province, trim(regio, ' ')) AS standard_region, province IS NOT NULL AS is_mapped
FROM kna1_customer LEFT JOIN region_spellings ON lower(trim(regio, ' ')) = spelling
WHERE loevm IS DISTINCT FROM 'X'
GROUP BY ALL
