"""DataFrame operators: cleaning, keys, warehouse checks, baskets, reports,
profiles, statistics and mining."""
