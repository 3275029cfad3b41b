"""Sources and sinks: Parquet tables, CSV files, delivered feed lines and shared folders."""
