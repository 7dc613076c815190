-- uses: daily_demand
-- Daily demand with every NULL replaced by 0.
SELECT hotel_id, considered_date,
       coalesce(net_room_revenue, 0) AS net_room_revenue, coalesce(no_rooms, 0) AS no_rooms,
       coalesce(inventory_rooms, 0) AS inventory_rooms, coalesce(cf_occ, 0) AS cf_occ,
       coalesce(cf_adr_by_room, 0) AS cf_adr_by_room, coalesce(revpar, 0) AS revpar,
       coalesce(days_prior, 0) AS days_prior, coalesce(base_price, 0) AS base_price,
       coalesce(min_price, 0) AS min_price, coalesce(max_price, 0) AS max_price,
       coalesce(holiday_power, 0) AS holiday_power
FROM daily_demand
