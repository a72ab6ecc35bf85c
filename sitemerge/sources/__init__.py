"""Data sources and sinks: Parquet extracts, CSV dumps, live databases and published versions."""
