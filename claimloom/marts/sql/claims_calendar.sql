-- uses: calendar_days, merge_claims
SELECT
    date_day,
    strftime(date_day, '%Y')::INTEGER AS year,
    strftime(date_day, '%m')::INTEGER AS month_num,
    strftime(date_day, '%b') AS month_name,
    (month_num + 2) // 3 AS quarter_num,
    format('Q{}', quarter_num) AS quarter,
    strftime(date_day, '%w')::INTEGER + 1 AS day_of_week_num,
    strftime(date_day, '%a') AS day_name,
    strftime(date_day, '%d')::INTEGER AS day_of_month,
    strftime(date_day, '%j')::INTEGER AS day_of_year,
    strftime(date_day, '%V')::INTEGER AS week_of_year,
    isodow(date_day) > 5 AS is_weekend,
    NOT is_weekend AS is_weekday,
    strftime(date_day, '%Y%m')::INTEGER AS year_month_key,
    make_date(year, month_num, 1) AS first_day_of_month,
    make_date(year, quarter_num * 3 - 2, 1) AS first_day_of_quarter,
    (SELECT count(*) FROM merge_claims WHERE service_date = date_day) AS claims
FROM calendar_days
