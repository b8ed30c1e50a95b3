"""Readers and writers for Parquet tables, raw text files, CSV, Excel workbooks and JDBC."""
