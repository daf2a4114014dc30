"""Data sources and sinks: CSV uploads, Parquet extracts and the warehouse."""
