-- uses: fill_missing
-- Change in rooms sold against the previous row of the hotel in 2024; 0 first and after a zero.
SELECT hotel_id, considered_date, no_rooms,
       CASE WHEN prev IS NULL OR prev = 0 THEN 0.0 ELSE no_rooms / prev - 1 END AS daily_cagr
FROM (SELECT *, lag(no_rooms) OVER (PARTITION BY hotel_id ORDER BY considered_date, no_rooms, cf_occ,
                                   cf_adr_by_room, base_price, min_price, max_price, net_room_revenue,
                                   inventory_rooms, revpar, holiday_power) AS prev
      FROM fill_missing WHERE year(considered_date) = 2024)
