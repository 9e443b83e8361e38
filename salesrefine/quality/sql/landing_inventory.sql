SELECT
    array_to_string(string_split(file_path, '/')[:-2], '/') AS folder, split_part(folder, '/', 1) AS feed,
    count(*) AS files, sum(octet_length(file_bytes))::BIGINT AS total_bytes,
    count(*) FILTER (octet_length(file_bytes) = 0) AS empty_files
FROM (SELECT * FROM landing_feed_files UNION ALL SELECT * FROM landing_master_files)
GROUP BY ALL
