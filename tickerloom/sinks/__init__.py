"""Output sinks: Parquet tables, a SQL database and email."""
