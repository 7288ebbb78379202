"""A star-schema warehouse of local businesses and their reviews, built with PySpark."""

__version__ = "0.1.0"
