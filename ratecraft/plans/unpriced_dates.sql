-- uses: daily_demand, master_room_rates, occupancy_pace
-- Dates from 2024-07-01 to year end that lack a capture, a rate, last year's day or last week's occupancy.
WITH flags AS (
  SELECT h.id AS hotel_id, d.day AS considered_date,
         NOT EXISTS (SELECT 1 FROM daily_demand x WHERE x.hotel_id = h.id AND x.considered_date = d.day) AS no_snapshot,
         NOT EXISTS (SELECT 1 FROM master_room_rates m WHERE m.hotel_id = h.id AND m.base_date = d.day) AS no_rate,
         NOT EXISTS (SELECT 1 FROM (SELECT hotel_id, year(considered_date) AS y, weekofyear(considered_date) AS w,
                                           isodow(considered_date) AS wd FROM daily_demand) x
                     WHERE x.hotel_id = h.id AND x.y = 2023 AND x.w = weekofyear(d.day) AND x.wd = isodow(d.day))
           AS no_previous_year,
         NOT EXISTS (SELECT 1 FROM occupancy_pace p WHERE p.hotel_id = h.id AND p.date_day = d.day
                     AND p.occupancy_rates_past IS NOT NULL) AS no_previous_week
  FROM hotel h, (SELECT CAST(x AS DATE) AS day
                 FROM unnest(generate_series(TIMESTAMP '2024-07-01', TIMESTAMP '2024-12-31', INTERVAL 1 DAY)) AS t(x)) d
)
SELECT * FROM flags WHERE no_snapshot OR no_rate OR no_previous_year OR no_previous_week
