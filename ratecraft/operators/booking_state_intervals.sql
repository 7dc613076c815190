-- Newest hotel-total state of each capture day, in force until the day before the next capture day.
WITH rows AS (
  SELECT company_id, considered_date, created_date, CAST(created_date AS DATE) AS valid_from, no_rooms,
         CASE WHEN isnan(net_room_revenue) THEN NULL ELSE net_room_revenue END AS net_room_revenue,
         CASE WHEN isnan(cf_occ) THEN NULL ELSE cf_occ END AS cf_occ
  FROM hotel_booking_room_analysis WHERE hotel_booking_room_type_id IS NULL AND created_date IS NOT NULL
),
last AS (SELECT company_id, considered_date, valid_from, max(created_date) AS t FROM rows GROUP BY ALL),
days AS (
  SELECT r.company_id, r.considered_date, r.valid_from, max(no_rooms) AS no_rooms,
         max(net_room_revenue) AS net_room_revenue, max(cf_occ) AS cf_occ
  FROM rows r JOIN last l ON l.company_id = r.company_id AND l.considered_date = r.considered_date AND l.t = r.created_date
  GROUP BY r.company_id, r.considered_date, r.valid_from
)
SELECT d.company_id, d.considered_date, d.valid_from,
       (SELECT CAST(min(n.valid_from) - 1 AS DATE) FROM days n
         WHERE n.company_id = d.company_id AND n.considered_date = d.considered_date AND n.valid_from > d.valid_from) AS valid_to,
       d.no_rooms, d.net_room_revenue, d.cf_occ
FROM days d
