"""Reports on levels, attendance, data quality and student identity."""
