-- The host values that history takes.
SELECT * FROM host_snapshots
