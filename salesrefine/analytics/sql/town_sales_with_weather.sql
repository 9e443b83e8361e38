SELECT
    sales.*, temp_max_c, rain_mm,
    EXISTS (SELECT 1 FROM gold_dim_date AS day WHERE calendar_date = billing_date AND day.is_dry_day) AS is_dry_day
FROM (
    SELECT
        upper(city) AS town, billing_date,
        sum(quantity)::DECIMAL(25, 3) AS total_units, sum(net_value)::DECIMAL(25, 2) AS total_net_value
    FROM silver_resolve_unknown JOIN gold_dim_outlet ON customer_id = outlet_id
    WHERE billing_date IS NOT NULL
    GROUP BY ALL
) AS sales
LEFT JOIN (
    SELECT upper(station) AS town, obs_date, avg(temp_max_c) AS temp_max_c, avg(rain_mm) AS rain_mm
    FROM weather_daily_observations
    GROUP BY ALL
) AS weather ON sales.town = weather.town AND billing_date = obs_date
