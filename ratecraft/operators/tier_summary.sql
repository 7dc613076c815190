-- uses: demand_tiers
-- Size and RevPAR range of each hotel's tiers.
SELECT hotel_id, new_cluster, count(*) AS points, min(revpar) AS min_revpar, max(revpar) AS max_revpar,
       avg(revpar) AS avg_revpar
FROM demand_tiers GROUP BY hotel_id, new_cluster
