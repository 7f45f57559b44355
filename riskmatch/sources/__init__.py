"""Data sources and sinks: Parquet directories, databases and message topics."""
