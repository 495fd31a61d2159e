"""Read-only data quality checks for the feed, incoming rows and the warehouse."""
