SELECT
    count(*) AS monthly_records, count(DISTINCT stationid) AS distinct_stations,
    sum(len(observations))::BIGINT AS total_daily_observations, count(DISTINCT batch_id) AS batch_count
FROM weather_raw
