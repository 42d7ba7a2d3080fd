-- Typed listing rows, repeats included.
SELECT * EXCLUDE (delivered) FROM parsed_listings
