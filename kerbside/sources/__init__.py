"""Data sources and storage: the event log, Parquet tables, the data lake and shared scratch space."""
