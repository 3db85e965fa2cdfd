"""Classify a news corpus by topic on Spark, using boosted trees or embedding clustering."""

__version__ = "0.1.0"
