-- uses: fill_missing, occupancy_pace, demand_tiers
-- Feature table of 2024: calendar parts, prior-year and week-old values, room growth and tier.
WITH f AS (
  SELECT hotel_id, considered_date, net_room_revenue, no_rooms, inventory_rooms, cf_occ, cf_adr_by_room, revpar,
         CAST(abs(days_prior) AS INTEGER) AS days_prior, base_price, min_price, max_price, holiday_power,
         month(considered_date) AS month, year(considered_date) AS year, day(considered_date) AS day,
         isodow(considered_date) - 1 AS day_of_week, weekofyear(considered_date) AS week_number
  FROM fill_missing
),
firsts AS (
  SELECT hotel_id, year, week_number, day_of_week, no_rooms, cf_occ, cf_adr_by_room FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, year, week_number, day_of_week
                                 ORDER BY considered_date, no_rooms, cf_occ, cf_adr_by_room, base_price) AS rn
    FROM f) WHERE rn = 1
),
g AS (
  SELECT f.*, p.no_rooms AS no_rooms_previous_year, p.cf_occ AS cf_occ_previous_year,
         p.cf_adr_by_room AS adr_previous_year, o.occupancy_rates_past AS cf_occ_previous_week
  FROM f
  LEFT JOIN firsts p ON p.hotel_id = f.hotel_id AND p.year = f.year - 1 AND p.week_number = f.week_number
                    AND p.day_of_week = f.day_of_week
  LEFT JOIN occupancy_pace o ON o.hotel_id = f.hotel_id AND o.date_day = f.considered_date
  WHERE f.year = 2024
),
tiers AS (SELECT DISTINCT hotel_id, revpar, new_cluster FROM demand_tiers)
SELECT g.* EXCLUDE (prev),
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE g.no_rooms / prev - 1 END AS daily_cagr,
       t.new_cluster
FROM (SELECT *, lag(no_rooms) OVER (PARTITION BY hotel_id ORDER BY considered_date, no_rooms, cf_occ,
                                   cf_adr_by_room, base_price, min_price, max_price, net_room_revenue,
                                   inventory_rooms, revpar, holiday_power) AS prev FROM g) g
LEFT JOIN tiers t ON t.hotel_id = g.hotel_id AND t.revpar = g.revpar
