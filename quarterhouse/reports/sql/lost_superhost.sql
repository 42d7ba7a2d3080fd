-- The status changes that are losses.
SELECT host_id, city, previous_status_as_of AS was_superhost_as_of,
       current_status_as_of AS lost_status_as_of
FROM superhost_status_changes
WHERE change_type = 'LOST_SUPERHOST'
