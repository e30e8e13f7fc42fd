"""Data sources and sinks: feed files, Parquet stores, databases and text extracts."""
