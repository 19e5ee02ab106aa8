"""Data sources and sinks: the search service, the archive and Parquet tables."""
