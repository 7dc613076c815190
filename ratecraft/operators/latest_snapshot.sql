-- uses: snapshot_scope
-- Rows of the scope at the greatest non-NULL capture time per company and stay date.
SELECT s.*
FROM snapshot_scope s
JOIN (SELECT company_id, considered_date, max(created_date) AS t
      FROM snapshot_scope GROUP BY company_id, considered_date) m
  ON m.company_id = s.company_id AND m.considered_date = s.considered_date AND m.t = s.created_date
