SELECT
    count(*) AS total_distributors, count(DISTINCT region) AS unique_regions,
    sum(fleet_size)::BIGINT AS total_fleet_size,
    (round(avg(10000 * service_level_pct)) / 10000)::DECIMAL(5, 4) AS avg_service_level,
    min(service_level_pct) AS min_service_level, max(service_level_pct) AS max_service_level,
    min(contract_signed_date) AS earliest_contract, max(contract_signed_date) AS latest_contract
FROM gold_dim_distributor
