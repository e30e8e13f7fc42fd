SELECT day AS Full_date,
       strftime(day, '%Y%m%d')::INT AS Date_key,
       isodow(day)::INT AS Day_of_week,
       dayofmonth(day)::INT AS Day_num_in_month,
       row_number() OVER (ORDER BY day)::INT AS Day_num_overall,
       dayname(day) AS Day_name,
       left(dayname(day), 3) AS Day_abbrev,
       if(isodow(day) <= 5, 'Weekday', 'Weekend') AS Weekday_flag,
       weekofyear(day)::INT AS Week_num_in_year,
       date_trunc('week', day)::DATE AS Week_begin_date,
       strftime(date_trunc('week', day), '%Y%m%d')::INT AS Week_begin_date_key,
       month(day)::INT AS Month_,
       monthname(day) AS Month_name,
       left(monthname(day), 3) AS Month_abbrev,
       quarter(day)::INT AS Quarter_,
       year(day)::INT AS Year_,
       strftime(day, '%Y%m')::INT AS Yearmo,
       if(day = last_day(day), 'Month End', 'Not Month End') AS Month_end_flag,
       if(strftime(day, '%m%d') = '0229', make_date(year(day) - 1, 3, 1), (day - INTERVAL 1 YEAR)::DATE)
           AS Same_day_year_ago,
       TIMESTAMP '2025-03-01' AS "Timestamp"
FROM calendar
