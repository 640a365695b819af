"""Readers: Parquet tables, CSV statement exports, statement workbooks, file listings."""
