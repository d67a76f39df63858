"""DataFrame transformations to clean, consolidate, load and correct data. None writes a table."""
