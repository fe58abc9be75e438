"""Readers for ticket extracts (Parquet, CSV, spreadsheet workbooks) and report writers."""
