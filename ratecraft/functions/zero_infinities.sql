-- Snapshot rows with infinite floating values set to 0 and NaN to NULL.
SELECT company_id, considered_date, created_date, hotel_booking_room_type_id,
       CASE WHEN isnan(net_room_revenue) THEN NULL WHEN isinf(net_room_revenue) THEN 0 ELSE net_room_revenue END AS net_room_revenue,
       no_rooms, inventory_rooms,
       CASE WHEN isnan(cf_occ) THEN NULL WHEN isinf(cf_occ) THEN 0 ELSE cf_occ END AS cf_occ,
       CASE WHEN isnan(cf_adr_by_room) THEN NULL WHEN isinf(cf_adr_by_room) THEN 0 ELSE cf_adr_by_room END AS cf_adr_by_room
FROM hotel_booking_room_analysis
