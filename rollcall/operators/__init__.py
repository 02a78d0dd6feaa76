"""DataFrame operators of the attendance engine, grouped by the report family they serve."""
