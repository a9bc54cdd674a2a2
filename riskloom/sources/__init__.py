"""Readers and writers for Parquet tables, CSV files, deliveries, stage tables and saved models."""
