"""Prepare flight records, train arrival-delay models and score new flights on Apache Spark."""

__version__ = "0.1.0"
