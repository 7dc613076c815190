-- uses: published_overlay
-- The overlaid priced rows in serving-table column order.
SELECT hotel_id, considered_date, month, year, day, day_of_week, week_number, net_room_revenue, no_rooms,
       inventory_rooms, cf_occ, cf_adr_by_room, revpar, days_prior, base_price, min_price, max_price,
       holiday_power, no_rooms_previous_year, cf_occ_previous_year, adr_previous_year, cf_occ_previous_week,
       daily_cagr, new_cluster, price_index, dynamic_price
FROM published_overlay
