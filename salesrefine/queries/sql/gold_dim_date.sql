SELECT
    CASE
        WHEN regexp_full_match(cal_date, '\d{4}-\d\d-\d\d') THEN try_strptime(cal_date, '%Y-%m-%d')
        WHEN regexp_full_match(cal_date, '\d\d/\d\d/\d{4}') THEN try_strptime(cal_date, '%d/%m/%Y')
    END::DATE AS calendar_date,
    flags[1] AS is_public_holiday, flags[2] AS is_poya_day, flags[3] AS is_dry_day
FROM (
    SELECT cal_date, list_transform([public_holiday, poya_day, liquor_sales_prohibited], lambda text: CASE
        WHEN regexp_full_match(text, '(?i) *(yes|y|true|1) *') THEN true
        WHEN regexp_full_match(text, '(?i) *(no|n|false|0) *') THEN false
    END) AS flags
    FROM holiday_calendar
)
