"""DataFrame operators: each takes and returns DataFrames, for all zones at once."""
