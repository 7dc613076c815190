-- uses: pricing_features
-- Unscaling gives the original features back, whole numbers as doubles.
SELECT hotel_id, considered_date, cf_adr_by_room, cf_occ, adr_previous_year, cf_occ_previous_year,
       CAST(no_rooms_previous_year AS DOUBLE) AS no_rooms_previous_year, cf_occ_previous_week, revpar,
       CAST(no_rooms AS DOUBLE) AS no_rooms, CAST(holiday_power AS DOUBLE) AS holiday_power,
       CAST(days_prior AS DOUBLE) AS days_prior
FROM pricing_features
