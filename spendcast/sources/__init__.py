"""Readers and writers: workbooks, CSV, Parquet, catalog tables and relational databases."""
