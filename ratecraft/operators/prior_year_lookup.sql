-- uses: fill_missing
-- Values of the earliest row with the same ISO week and weekday in the previous calendar year.
WITH f AS (
  SELECT *, year(considered_date) AS y, weekofyear(considered_date) AS wk, isodow(considered_date) - 1 AS dow
  FROM fill_missing
),
firsts AS (
  SELECT hotel_id, y, wk, dow, no_rooms, cf_occ, cf_adr_by_room FROM (
    SELECT *, row_number() OVER (PARTITION BY hotel_id, y, wk, dow
                                 ORDER BY considered_date, no_rooms, cf_occ, cf_adr_by_room, base_price) AS rn
    FROM f) WHERE rn = 1
)
SELECT DISTINCT f.hotel_id, f.considered_date, p.no_rooms AS no_rooms_previous_year,
       p.cf_occ AS cf_occ_previous_year, p.cf_adr_by_room AS adr_previous_year
FROM f LEFT JOIN firsts p ON p.hotel_id = f.hotel_id AND p.y = f.y - 1 AND p.wk = f.wk AND p.dow = f.dow
