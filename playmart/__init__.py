"""Playmart: a music service's activity log and song catalog as a star schema on Spark."""

__version__ = "0.1.0"
