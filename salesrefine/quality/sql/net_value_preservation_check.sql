SELECT
    earlier.total AS total_net_value_before, later.total AS total_net_value_after,
    later.total - earlier.total AS net_value_difference,
    earlier.lines AS total_rows_before, later.lines AS total_rows_after, later.lines - earlier.lines AS row_difference,
    if(abs(net_value_difference) < 0.01, 'PASS', 'FAIL') AS validation_status
FROM (SELECT coalesce(sum(net_value), 0)::DECIMAL(25, 2), count(*) FROM silver_fact_billing) AS earlier (total, lines)
POSITIONAL JOIN
    (SELECT coalesce(sum(net_value), 0)::DECIMAL(25, 2), count(*) FROM silver_resolve_unknown) AS later (total, lines)
