"""Data sources and sinks: delivered files, Parquet datasets and the warehouse."""
