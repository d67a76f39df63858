"""Batch jobs that take DataFrames, write outputs and audit reports, and return the result rows."""
