-- uses: dynamic_prices, pricing_scope, next_version
-- Flagship rows as history records of the next version, run time 2024-07-01 03:00.
SELECT CAST(NULL AS VARCHAR) AS created_by, TIMESTAMP '2024-07-01 03:00:00' AS created_date,
       CAST(NULL AS VARCHAR) AS last_modified_by, CAST(NULL AS TIMESTAMP) AS last_modified_date,
       d.cf_adr_by_room AS adr, d.cf_occ AS current_occupancy, CAST(NULL AS DOUBLE) AS current_price,
       d.considered_date AS date_day, CAST(NULL AS DOUBLE) AS dynamic_price, CAST(NULL AS VARCHAR) AS source,
       'CALCULATED' AS status, d.cf_occ_previous_week AS previous_week_occupancy,
       (SELECT version FROM next_version) AS version, CAST(NULL AS BIGINT) AS building_id, d.hotel_id,
       s.room_type_id, CAST(NULL AS INTEGER) AS hse, d.price_index
FROM dynamic_prices d
JOIN pricing_scope s ON s.hotel_id = d.hotel_id AND s.room_type_id IS NOT NULL
