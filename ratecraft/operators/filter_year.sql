-- uses: daily_demand
-- Daily demand rows of 2024.
SELECT * FROM daily_demand WHERE year(considered_date) = 2024
