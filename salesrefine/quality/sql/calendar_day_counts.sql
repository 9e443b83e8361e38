SELECT
    sum(is_dry_day IS TRUE)::BIGINT AS dry_day_count, sum(is_poya_day IS TRUE)::BIGINT AS poya_day_count,
    count(*) AS total_days
FROM gold_dim_date
