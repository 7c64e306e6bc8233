"""Readers for Parquet datasets, landing folders, CSV files and workbooks."""
