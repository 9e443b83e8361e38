-- The latest version of each line, unless it is a test row.
SELECT * EXCLUDE (version) FROM ranked_billing_lines
WHERE version = 1 AND (customer_id <> 'ZZTEST0001' OR quantity <> 9999)
