-- Hotel-total snapshots with a stay date in 2023 or 2024 (as-of 2024-07-01).
SELECT company_id, considered_date, created_date, hotel_booking_room_type_id, net_room_revenue, no_rooms,
       inventory_rooms, cf_occ, cf_adr_by_room
FROM hotel_booking_room_analysis
WHERE hotel_booking_room_type_id IS NULL
  AND considered_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
