-- Occupancy fraction and RevPAR rounded half away from zero for every snapshot row.
SELECT company_id, considered_date, created_date, hotel_booking_room_type_id,
       cf_occ / 100 AS cf_occ,
       round(CASE WHEN inventory_rooms = 0 THEN net_room_revenue
                  WHEN net_room_revenue = 0 THEN 0
                  ELSE net_room_revenue / inventory_rooms END) AS revpar
FROM hotel_booking_room_analysis
