"""Readers for the raw data: Parquet tables, JSON and CSV files, deliveries and databases."""
