"""Sources and sinks: Parquet sources, CSV, JDBC and SQL over registered tables."""
