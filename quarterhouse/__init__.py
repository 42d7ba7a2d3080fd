"""A Spark warehouse for quarterly snapshots of short-term-rental listings and their calendars."""

__version__ = "0.1.0"
