-- uses: fill_missing
-- One-dimensional k-means of each hotel's 2024 RevPAR (k = min(3, distinct values)), replayed step by step.
WITH RECURSIVE pts AS (
  SELECT hotel_id, considered_date, revpar FROM fill_missing WHERE year(considered_date) = 2024
),
init AS (
  SELECT hotel_id, least(3, count(DISTINCT revpar)) AS k, min(revpar) AS lo, max(revpar) AS hi
  FROM pts GROUP BY hotel_id
),
c0 AS (
  SELECT hotel_id, list_transform(range(1, k + 1), lambda i: lo + ((2 * i - 1) / (2 * k)) * (hi - lo)) AS cs
  FROM init
),
iter(hotel_id, cs, moved) AS (
  SELECT hotel_id, cs, true FROM c0
  UNION ALL
  SELECT hotel_id, new_cs, new_cs <> cs FROM (
    SELECT hotel_id, cs,
           list_transform(range(1, len(cs) + 1),
                          lambda i: coalesce(list_filter(means, lambda e: e.lbl = i)[1].m, cs[i])) AS new_cs
    FROM (
      SELECT hotel_id, cs, list({'lbl': lbl, 'm': m}) AS means FROM (
        SELECT hotel_id, cs, lbl, sum(revpar) / count(*) AS m FROM (
          SELECT it.hotel_id, it.cs, p.revpar,
                 list_position(list_transform(it.cs, lambda x: abs(p.revpar - x)),
                               list_min(list_transform(it.cs, lambda x: abs(p.revpar - x)))) AS lbl
          FROM iter it JOIN pts p ON p.hotel_id = it.hotel_id
          WHERE it.moved
        ) GROUP BY hotel_id, cs, lbl
      ) GROUP BY hotel_id, cs
    )
  )
),
final AS (SELECT hotel_id, cs FROM iter WHERE NOT moved),
lab AS (
  SELECT p.hotel_id, p.considered_date, p.revpar,
         list_position(list_transform(f.cs, lambda x: abs(p.revpar - x)),
                       list_min(list_transform(f.cs, lambda x: abs(p.revpar - x)))) AS lbl
  FROM pts p JOIN final f ON f.hotel_id = p.hotel_id
),
rk AS (
  SELECT hotel_id, lbl, dense_rank() OVER (PARTITION BY hotel_id ORDER BY mn) AS tier
  FROM (SELECT hotel_id, lbl, min(revpar) AS mn FROM lab GROUP BY hotel_id, lbl)
)
SELECT lab.hotel_id, lab.considered_date, lab.revpar, rk.tier AS new_cluster
FROM lab JOIN rk ON rk.hotel_id = lab.hotel_id AND rk.lbl = lab.lbl
