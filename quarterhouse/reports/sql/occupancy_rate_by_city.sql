-- The booked fraction of each snapshot's valid days.
SELECT city, quarter_label, sum(days)::BIGINT AS total_listing_days,
       sum(booked)::BIGINT AS booked_days, booked_days / total_listing_days AS occupancy_rate
FROM listing_days
WHERE days > 0
GROUP BY city, quarter_label
