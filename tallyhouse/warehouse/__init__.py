"""Parquet tables that are published together, and the orders star schema stored in them."""
