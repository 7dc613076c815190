-- uses: eligible_bookings, calendar_days, hotel_capacity
-- Daily rooms, occupancy, ADR, revenue and RevPAR per hotel from reservation lines; money summed as
-- 18-place decimals and the total rounded to 9 places.
WITH n AS (
  SELECT e.hotel_id, c.day,
         CASE WHEN e.night > 0 THEN e.total_price / nullif(e.room_count * e.night, 0)
              ELSE e.total_price / nullif(e.room_count, 0) END AS rate,
         e.total_price / nullif(e.room_count * e.night, 0) AS share
  FROM eligible_bookings e
  JOIN calendar_days c ON c.day BETWEEN e.arrival_date AND e.departure_date
                      AND (c.day < e.departure_date OR e.arrival_date = e.departure_date)
)
SELECT n.hotel_id, n.day AS considered_date,
       count(*) / nullif(cap.capacity, 0)::DOUBLE AS cf_occ,
       count(*) AS no_rooms,
       round(CAST(round(sum(CAST(rate AS DECIMAL(38,18))), 9) AS DOUBLE) / count(rate)) AS cf_adr_by_room,
       round(CAST(round(sum(CAST(share AS DECIMAL(38,18))), 9) AS DOUBLE)) AS net_room_revenue,
       round(round(CAST(round(sum(CAST(rate AS DECIMAL(38,18))), 9) AS DOUBLE)) / nullif(cap.capacity, 0)) AS revpar,
       cap.capacity AS inventory_rooms
FROM n LEFT JOIN hotel_capacity cap ON cap.hotel_id = n.hotel_id
GROUP BY n.hotel_id, n.day, cap.capacity
