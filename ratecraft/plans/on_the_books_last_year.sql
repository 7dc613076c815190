-- uses: booking_state_intervals
-- Stay dates of the rest of 2024 beside the same weekday a year earlier, both as known at that point.
SELECT h.id AS hotel_id, CAST(date_trunc('month', n.considered_date) AS DATE) AS month, count(*) AS days,
       CAST(sum(n.no_rooms) AS BIGINT) AS rooms_now, sum(n.net_room_revenue) AS revenue_now,
       CAST(sum(p.no_rooms) AS BIGINT) AS rooms_last_year, sum(p.net_room_revenue) AS revenue_last_year
FROM booking_state_intervals n
JOIN booking_state_intervals p ON p.company_id = n.company_id AND p.considered_date = n.considered_date - 364
JOIN hotel h ON h.company_id = n.company_id
WHERE n.considered_date BETWEEN DATE '2024-07-01' AND DATE '2024-12-31'
  AND DATE '2024-07-01' BETWEEN n.valid_from AND coalesce(n.valid_to, DATE '9999-01-01')
  AND DATE '2024-07-01' - 364 BETWEEN p.valid_from AND coalesce(p.valid_to, DATE '9999-01-01')
  AND n.no_rooms IS NOT NULL AND n.net_room_revenue IS NOT NULL
  AND p.no_rooms IS NOT NULL AND p.net_room_revenue IS NOT NULL
GROUP BY 1, 2
