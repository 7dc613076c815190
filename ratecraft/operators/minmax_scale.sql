-- uses: pricing_features
-- Per-hotel min-max scaling of the demand features; NULL stays NULL, a constant feature gives 0.
SELECT hotel_id, considered_date,
       CASE WHEN cf_adr_by_room IS NULL THEN NULL WHEN max(cf_adr_by_room) OVER h = min(cf_adr_by_room) OVER h THEN 0.0
            ELSE (cf_adr_by_room - min(cf_adr_by_room) OVER h) / (max(cf_adr_by_room) OVER h - min(cf_adr_by_room) OVER h) END AS s_cf_adr_by_room,
       CASE WHEN cf_occ IS NULL THEN NULL WHEN max(cf_occ) OVER h = min(cf_occ) OVER h THEN 0.0
            ELSE (cf_occ - min(cf_occ) OVER h) / (max(cf_occ) OVER h - min(cf_occ) OVER h) END AS s_cf_occ,
       CASE WHEN adr_previous_year IS NULL THEN NULL WHEN max(adr_previous_year) OVER h = min(adr_previous_year) OVER h THEN 0.0
            ELSE (adr_previous_year - min(adr_previous_year) OVER h) / (max(adr_previous_year) OVER h - min(adr_previous_year) OVER h) END AS s_adr_previous_year,
       CASE WHEN cf_occ_previous_year IS NULL THEN NULL WHEN max(cf_occ_previous_year) OVER h = min(cf_occ_previous_year) OVER h THEN 0.0
            ELSE (cf_occ_previous_year - min(cf_occ_previous_year) OVER h) / (max(cf_occ_previous_year) OVER h - min(cf_occ_previous_year) OVER h) END AS s_cf_occ_previous_year,
       CASE WHEN no_rooms_previous_year IS NULL THEN NULL WHEN max(no_rooms_previous_year) OVER h = min(no_rooms_previous_year) OVER h THEN 0.0
            ELSE (no_rooms_previous_year - min(no_rooms_previous_year) OVER h) / (max(no_rooms_previous_year) OVER h - min(no_rooms_previous_year) OVER h) END AS s_no_rooms_previous_year,
       CASE WHEN cf_occ_previous_week IS NULL THEN NULL WHEN max(cf_occ_previous_week) OVER h = min(cf_occ_previous_week) OVER h THEN 0.0
            ELSE (cf_occ_previous_week - min(cf_occ_previous_week) OVER h) / (max(cf_occ_previous_week) OVER h - min(cf_occ_previous_week) OVER h) END AS s_cf_occ_previous_week,
       CASE WHEN revpar IS NULL THEN NULL WHEN max(revpar) OVER h = min(revpar) OVER h THEN 0.0
            ELSE (revpar - min(revpar) OVER h) / (max(revpar) OVER h - min(revpar) OVER h) END AS s_revpar,
       CASE WHEN no_rooms IS NULL THEN NULL WHEN max(no_rooms) OVER h = min(no_rooms) OVER h THEN 0.0
            ELSE (no_rooms - min(no_rooms) OVER h) / (max(no_rooms) OVER h - min(no_rooms) OVER h) END AS s_no_rooms,
       CASE WHEN holiday_power IS NULL THEN NULL WHEN max(holiday_power) OVER h = min(holiday_power) OVER h THEN 0.0
            ELSE (holiday_power - min(holiday_power) OVER h) / (max(holiday_power) OVER h - min(holiday_power) OVER h) END AS s_holiday_power,
       CASE WHEN days_prior IS NULL THEN NULL WHEN max(days_prior) OVER h = min(days_prior) OVER h THEN 0.0
            ELSE (days_prior - min(days_prior) OVER h) / (max(days_prior) OVER h - min(days_prior) OVER h) END AS s_days_prior
FROM pricing_features
WINDOW h AS (PARTITION BY hotel_id)
