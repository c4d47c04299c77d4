"""DataFrame-to-DataFrame operators: validation, checks, marts, derived tables, history, loads."""
