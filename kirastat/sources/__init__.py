"""Sources and sinks: Parquet tables, CSV files and saved models."""
