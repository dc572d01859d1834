"""Readers and writers: Parquet tables, CSV folders, catalog tables, landed JSON."""
