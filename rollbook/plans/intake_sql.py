"""DuckDB equivalents of the intake queries that can be expressed in SQL."""

from rollbook.plans.sql_terms import file_key, file_month

REPORT_FILE_MONTHS = f"""
SELECT center, file_name, {file_key("file_name")} AS file_key,
    {file_month("file_name", december_fix=False)} AS stamped_month,
    {file_month("file_name")} AS report_month
FROM (SELECT center, file_name FROM report_rows
    UNION SELECT center, file_name FROM report_files
    UNION SELECT center, file_name FROM workbooks)
"""
