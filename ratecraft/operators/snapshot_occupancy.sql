-- uses: snapshot_as_of
-- Highest occupancy fraction among hotel-total rows at the current and at the week-old capture.
SELECT a.company_id, a.considered_date,
       (SELECT max(s.cf_occ) FROM hotel_booking_room_analysis s
         WHERE s.company_id = a.company_id AND s.considered_date = a.considered_date
           AND s.hotel_booking_room_type_id IS NULL AND s.created_date = a.max_created_current) / 100
         AS occupancy_rates,
       (SELECT max(s.cf_occ) FROM hotel_booking_room_analysis s
         WHERE s.company_id = a.company_id AND s.considered_date = a.considered_date
           AND s.hotel_booking_room_type_id IS NULL AND s.created_date = a.max_created_previous) / 100
         AS occupancy_rates_past
FROM snapshot_as_of a
