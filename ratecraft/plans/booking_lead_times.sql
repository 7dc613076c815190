-- Lead days from booking date to arrival per hotel and arrival month: count, mean, exact median and p90.
SELECT hotel_id, date_trunc('month', arrival_date)::DATE AS arrival_month, count(*) AS bookings,
       avg(lead_days) AS avg_lead_days,
       quantile_cont(lead_days, 0.5) AS median_lead_days,
       quantile_cont(lead_days, 0.9) AS p90_lead_days
FROM (SELECT hotel_id, arrival_date, arrival_date - CAST(created_date AS DATE) AS lead_days
      FROM hotel_booking WHERE created_date IS NOT NULL)
GROUP BY hotel_id, date_trunc('month', arrival_date)
