"""Data sources and storage: input tables, CSV files and the data lake."""
