"""Build a roster and a progress history from tutoring centers' monthly reports using Spark."""

__version__ = "0.1.0"
