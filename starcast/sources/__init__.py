"""Readers for the shop's Parquet tables and raw CSV feeds."""
