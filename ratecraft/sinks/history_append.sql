-- uses: price_records
-- The stored history in its record columns plus this run's records once.
SELECT created_by, created_date, last_modified_by, last_modified_date, adr, current_occupancy, current_price,
       date_day, dynamic_price, source, status, previous_week_occupancy, version, building_id, hotel_id,
       room_type_id, hse, price_index
FROM hotel_dynamic_price
UNION ALL
SELECT * FROM price_records
