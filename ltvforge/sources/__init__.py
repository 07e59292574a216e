"""Sources and sinks: Parquet tables, delivered JSON-array files and exports."""
