-- uses: eligible_bookings, calendar_days
-- Least squares of log rooms on log rate, both less their mean over days of one year, month and weekday.
WITH nights AS (
  SELECT e.hotel_id, c.day,
         CASE WHEN e.night > 0 THEN e.total_price / nullif(e.room_count * e.night, 0)
              ELSE e.total_price / nullif(e.room_count, 0) END AS rate
  FROM eligible_bookings e
  JOIN calendar_days c ON c.day BETWEEN e.arrival_date AND e.departure_date
                      AND (c.day < e.departure_date OR e.arrival_date = e.departure_date)
  WHERE c.day < DATE '2024-07-01'
),
days AS (
  SELECT hotel_id, day, count(*) AS rooms, avg(CASE WHEN NOT isnan(rate) THEN rate END) AS adr FROM nights GROUP BY 1, 2
),
means AS (
  SELECT hotel_id, date_trunc('month', day) AS month, isodow(day) AS weekday, avg(ln(adr)) AS x, avg(ln(rooms)) AS y,
         max(adr) > min(adr) * (1 + 1e-12) AS varies
  FROM days WHERE adr > 0 GROUP BY 1, 2, 3
),
centred AS (
  SELECT d.hotel_id, ln(d.adr) - m.x AS x, ln(d.rooms) - m.y AS y
  FROM days d JOIN means m ON m.hotel_id = d.hotel_id AND m.month = date_trunc('month', d.day) AND m.weekday = isodow(d.day)
  WHERE d.adr > 0
),
slopes AS (
  SELECT c.hotel_id, count(*) AS days, sum(x * x) AS xx,
         CASE WHEN (SELECT bool_or(varies) FROM means m WHERE m.hotel_id = c.hotel_id) THEN sum(x * y) / sum(x * x) END AS slope,
         count(*) - (SELECT count(*) FROM means m WHERE m.hotel_id = c.hotel_id) - 1 AS freedom
  FROM centred c GROUP BY c.hotel_id
)
SELECT s.hotel_id, s.days, s.slope AS elasticity,
       CASE WHEN s.freedom > 0 AND s.slope IS NOT NULL THEN
         (SELECT sqrt(sum(power(c.y - s.slope * c.x, 2)) / (s.freedom * s.xx)) FROM centred c WHERE c.hotel_id = s.hotel_id)
       END AS std_error
FROM slopes s
