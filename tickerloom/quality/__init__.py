"""Read-only data quality reports for the feed and the stored history."""
