"""Readers for strategy tester files, raw or packed into Parquet, and for the loaded tables."""
