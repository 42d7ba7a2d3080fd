-- The status changes that are gains.
SELECT host_id, city, current_status_as_of AS gained_status_as_of
FROM superhost_status_changes
WHERE change_type = 'GAINED_SUPERHOST'
