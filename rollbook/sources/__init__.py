"""Readers for report folders, CSV files, workbooks, batches and control files."""
