"""Data sources and sinks: Parquet exports, databases, CSV files, stored tables and scratch space."""
