-- Each snapshot row once per hotel of its company.
SELECT h.id AS hotel_id, s.company_id, s.considered_date, s.created_date, s.hotel_booking_room_type_id,
       s.net_room_revenue, s.no_rooms, s.inventory_rooms, s.cf_occ, s.cf_adr_by_room
FROM hotel_booking_room_analysis s
JOIN hotel h ON h.company_id = s.company_id
