"""DataFrame operators: mapping, filters, casts, lookups, loads, checks, run-log analytics and lineage."""
