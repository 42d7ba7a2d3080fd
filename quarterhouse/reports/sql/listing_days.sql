-- Valid and booked days per listing and snapshot.
SELECT listing_id, city, quarter_label, count(available) AS days,
       count(*) FILTER (NOT available) AS booked
FROM silver_calendar
GROUP BY ALL
