"""Warehouse storage: Parquet tables with multi-table commits, and their update strategies."""
