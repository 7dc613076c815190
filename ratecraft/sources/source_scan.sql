-- Every stored snapshot row with its declared columns, NaN read as NULL.
SELECT company_id, considered_date, created_date, hotel_booking_room_type_id,
       CASE WHEN isnan(net_room_revenue) THEN NULL ELSE net_room_revenue END AS net_room_revenue,
       no_rooms, inventory_rooms,
       CASE WHEN isnan(cf_occ) THEN NULL ELSE cf_occ END AS cf_occ,
       CASE WHEN isnan(cf_adr_by_room) THEN NULL ELSE cf_adr_by_room END AS cf_adr_by_room
FROM hotel_booking_room_analysis
