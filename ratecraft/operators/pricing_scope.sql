-- Each hotel with its company and its lowest-id master room (NULL when none).
SELECT h.id AS hotel_id, h.company_id,
       (SELECT min(rt.id) FROM hotel_booking_room_type rt
         WHERE rt.hotel_id = h.id AND rt.category = 'master_room') AS room_type_id
FROM hotel h
