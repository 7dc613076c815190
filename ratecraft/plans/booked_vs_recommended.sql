-- uses: eligible_bookings, calendar_days
-- Each night's rate beside the price of the last run stored before its reservation was made.
WITH nights AS (
  SELECT row_number() OVER () AS n, e.hotel_id, e.room_type_id, c.day, b.created_date AS booked,
         CASE WHEN e.night > 0 THEN e.total_price / nullif(e.room_count * e.night, 0)
              ELSE e.total_price / nullif(e.room_count, 0) END AS paid
  FROM eligible_bookings e
  JOIN hotel_booking b ON b.id = e.booking_id
  JOIN calendar_days c ON c.day BETWEEN e.arrival_date AND e.departure_date
                      AND (c.day < e.departure_date OR e.arrival_date = e.departure_date)
),
offered AS (
  SELECT n.*, h.price_index, rank() OVER (PARTITION BY n.n ORDER BY h.created_date DESC) AS age
  FROM nights n
  JOIN hotel_dynamic_price h ON h.hotel_id = n.hotel_id AND h.room_type_id = n.room_type_id AND h.date_day = n.day
   AND h.version IS NOT NULL AND h.price_index IS NOT NULL AND NOT isnan(h.price_index) AND h.created_date <= n.booked
  WHERE n.paid IS NOT NULL AND NOT isnan(n.paid)
),
priced AS (
  SELECT o.n, o.hotel_id, o.day, o.paid,
         max(round(CASE WHEN p < r.min_price THEN r.min_price WHEN p > r.max_price THEN r.max_price ELSE p END)) AS price
  FROM offered o
  JOIN hotel_booking_base_price r ON r.room_type_id = o.room_type_id AND r.base_date = o.day
  LEFT JOIN (SELECT e.hotel_id, e.start_date, e.end_date, k.coefficient
             FROM hotel_booking_holiday_special_event e JOIN hse_coefficient k ON k.power = e.power WHERE e.is_imported) v
    ON v.hotel_id = o.hotel_id AND o.day BETWEEN v.start_date AND v.end_date,
  LATERAL (SELECT (r.base_price * 0.4::DOUBLE + r.max_price * 0.5::DOUBLE + r.min_price * 0.1::DOUBLE)
                  * o.price_index * coalesce(v.coefficient, 1.0::DOUBLE) AS p) x
  WHERE o.age = 1 GROUP BY ALL
)
SELECT hotel_id, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS nights, avg(paid) AS paid_rate,
       avg(price) AS recommended_price, avg(paid) / nullif(avg(price), 0) - 1 AS gap
FROM priced WHERE price IS NOT NULL GROUP BY 1, 2
