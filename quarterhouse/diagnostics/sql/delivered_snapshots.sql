-- Each snapshot between its city's previous and next one.
SELECT *, lead(quarter_label) OVER (PARTITION BY city ORDER BY quarter_label) AS next_quarter
FROM snapshot_sequence
