"""Readers and writers for Parquet tables, CSV files, submitted records and versioned output folders."""
