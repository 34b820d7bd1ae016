"""Readers for the programme's Parquet, relational database and text sources."""
