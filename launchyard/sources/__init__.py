"""Data sources and sinks: Parquet tables, page files, the warehouse and JDBC."""
