"""Business reports on supply, prices, occupancy and hosts, as DataFrame transformations."""
