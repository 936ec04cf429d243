"""Sources and sinks: Parquet tables, topics, JSON collections, CSV uploads and JDBC."""
