"""Models trained on the progress history and the report archive."""
