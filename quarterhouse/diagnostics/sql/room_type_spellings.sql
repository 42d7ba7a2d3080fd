-- Spellings and rows per normalized room type.
SELECT room_type_normalized, count(room_type) AS spellings, sum(row_count)::BIGINT AS row_count
FROM room_type_mapping_frequency GROUP BY 1
