"""Predict which customers of an online shop will leave a positive review, using Apache Spark."""

__version__ = "0.1.0"
