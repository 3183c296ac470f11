-- The calendar: 5,843 days from 2007-01-01 with their 29 attributes.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_dim_pk,
       d AS date_actual,
       CAST(epoch(d) AS BIGINT) AS epoch,
       CAST(day(d) AS VARCHAR) || CASE WHEN day(d) IN (1, 21, 31) THEN 'st'
                                       WHEN day(d) IN (2, 22) THEN 'nd'
                                       WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
       list_extract(['Понедельник', 'Вторник', 'Среда', 'Четверг', 'Пятница', 'Суббота', 'Воскресенье'],
                    CAST(isodow(d) AS INTEGER)) AS day_name,
       CAST(isodow(d) AS INTEGER) AS day_of_week,
       CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(d - CAST(date_trunc('quarter', d) AS DATE) AS INTEGER) + 1 AS day_of_quarter,
       CAST(dayofyear(d) AS INTEGER) AS day_of_year,
       CAST((day(d) - 1) // 7 + 1 AS INTEGER) AS week_of_month,
       CAST(weekofyear(d) AS INTEGER) AS week_of_year,
       CAST(isoyear(d) AS VARCHAR) || '-W' || lpad(CAST(weekofyear(d) AS VARCHAR), 2, '0') || '-'
           || CAST(isodow(d) AS VARCHAR) AS week_of_year_iso,
       CAST(month(d) AS INTEGER) AS month_actual,
       list_extract(['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август',
                     'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'], CAST(month(d) AS INTEGER)) AS month_name,
       strftime(d, '%b') AS month_name_abbreviated,
       CAST(quarter(d) AS INTEGER) AS quarter_actual,
       list_extract(['First', 'Second', 'Third', 'Fourth'], CAST(quarter(d) AS INTEGER)) AS quarter_name,
       CAST(year(d) AS INTEGER) AS year_actual,
       CAST(d - CAST(isodow(d) - 1 AS INTEGER) AS DATE) AS first_day_of_week,
       CAST(d + CAST(7 - isodow(d) AS INTEGER) AS DATE) AS last_day_of_week,
       CAST(date_trunc('month', d) AS DATE) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       CAST(date_trunc('quarter', d) AS DATE) AS first_day_of_quarter,
       last_day(CAST(date_trunc('quarter', d) AS DATE) + INTERVAL 2 MONTH) AS last_day_of_quarter,
       CAST(date_trunc('year', d) AS DATE) AS first_day_of_year,
       make_date(year(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy,
       strftime(d, '%m%d%Y') AS mmddyyyy,
       isodow(d) >= 6 AS weekend_indr
FROM (SELECT CAST(DATE '2007-01-01' + CAST(i AS INTEGER) AS DATE) AS d FROM range(5843) t(i))
