"""Spark jobs for places, bike trips, chat activity and movie ratings."""

__version__ = "0.1.0"
