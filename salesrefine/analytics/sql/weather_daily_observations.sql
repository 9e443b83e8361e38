SELECT stationid, obs_date, station, temp_max_c, temp_min_c, rain_mm, humidity_pct
FROM (
    SELECT
        stationid, try_cast(regexp_extract(day.obs_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
        trim(station, ' ') AS station,
        nullif(nullif(day.temp_max_c, -999), 'NaN') AS temp_max_c,
        nullif(nullif(day.temp_min_c, -999), 'NaN') AS temp_min_c,
        nullif(nullif(day.rain_mm, -999), 'NaN') AS rain_mm,
        nullif(day.humidity_pct, -999) AS humidity_pct,
        retrievedat, ingest_timestamp, place
    FROM (SELECT *, unnest(observations) AS day, generate_subscripts(observations, 1) AS place FROM weather_raw)
)
WHERE stationid IS NOT NULL AND obs_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY stationid, obs_date
    ORDER BY
        retrievedat DESC, ingest_timestamp DESC, place DESC,
        station DESC, temp_max_c DESC, temp_min_c DESC, rain_mm DESC, humidity_pct DESC
)
