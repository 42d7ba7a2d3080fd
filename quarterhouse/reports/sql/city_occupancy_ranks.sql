-- Each city's rank by occupancy within a quarter.
SELECT *, (rank() OVER (PARTITION BY quarter_label ORDER BY occupancy_rate DESC))::INTEGER AS rnk
FROM occupancy_rate_by_city
