"""Sources and sinks: the raw layer, layered Parquet tables, code tables and JDBC."""
