-- Occupancy per neighbourhood, which does not depend on how the facts are laid out.
SELECT * FROM occupancy_rate_by_neighbourhood
