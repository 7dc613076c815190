-- uses: daily_demand
-- Daily demand rows from 2024-07-01 on.
SELECT * FROM daily_demand WHERE considered_date >= DATE '2024-07-01'
