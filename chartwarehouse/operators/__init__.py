"""DataFrame transforms: flattening, insert-if-absent, dimensions, lookups, marts and reports."""
