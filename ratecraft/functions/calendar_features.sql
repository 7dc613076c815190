-- uses: daily_demand
-- Calendar parts of each distinct hotel stay date; weekday Monday = 0, ISO week.
SELECT DISTINCT hotel_id, considered_date, month(considered_date) AS month, year(considered_date) AS year,
       day(considered_date) AS day, isodow(considered_date) - 1 AS day_of_week,
       weekofyear(considered_date) AS week_number
FROM daily_demand
