-- Inner combination of each reservation with guest, price, facility and an existing linked room type.
SELECT b.id AS booking_id, b.hotel_id, b.arrival_date, b.departure_date, b.status, b.room_count,
       g.id AS guest_id, g.night, p.id AS price_id, p.total_price, f.id AS facility_id, f.special_offer,
       rt.id AS room_type_id, rt.category
FROM hotel_booking b
JOIN hotel_booking_guest g ON g.hotel_booking_id = b.id
JOIN hotel_booking_price p ON p.hotel_booking_id = b.id
JOIN hotel_booking_room_facility f ON f.hotel_booking_id = b.id
JOIN hotel_booking_and_room_type l ON l.hotel_booking_id = b.id
JOIN hotel_booking_room_type rt ON rt.id = l.hotel_booking_room_type_id
