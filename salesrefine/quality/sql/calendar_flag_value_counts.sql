SELECT column_name, value, count(*) AS row_count
FROM holiday_calendar
UNPIVOT INCLUDE NULLS (value FOR column_name IN (public_holiday, poya_day, liquor_sales_prohibited))
GROUP BY ALL
