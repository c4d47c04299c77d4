"""Column helpers: rounding, NaN handling, type names and row digests."""
