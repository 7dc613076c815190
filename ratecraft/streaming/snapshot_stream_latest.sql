-- Hotel-total rows at the greatest non-NULL capture time per company and stay date, all stay dates.
WITH s AS (SELECT * FROM hotel_booking_room_analysis WHERE hotel_booking_room_type_id IS NULL)
SELECT s.company_id, s.considered_date, s.created_date, s.hotel_booking_room_type_id, s.net_room_revenue,
       s.no_rooms, s.inventory_rooms, s.cf_occ, s.cf_adr_by_room
FROM s JOIN (SELECT company_id, considered_date, max(created_date) AS t FROM s GROUP BY company_id, considered_date) m
  ON m.company_id = s.company_id AND m.considered_date = s.considered_date AND m.t = s.created_date
