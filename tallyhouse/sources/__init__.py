"""Sources and sinks: Parquet tables, CSV files, relational databases and stored job output."""
