"""Tripmart: the data warehouse of a corporate travel agency, built and queried with Spark."""

__version__ = "0.1.0"
