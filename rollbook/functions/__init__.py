"""Column expressions for manually entered text, dates, numbers and file names."""
