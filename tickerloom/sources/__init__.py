"""Quote data sources: stored tables, the quote service, its responses and JSON files."""
