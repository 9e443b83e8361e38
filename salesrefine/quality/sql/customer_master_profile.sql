SELECT
    count(*) AS total_rows, count(DISTINCT kunnr) AS distinct_customers,
    count(*) FILTER (loevm = 'X') AS deleted_customers, total_rows - deleted_customers AS active_customers
FROM kna1_customer
