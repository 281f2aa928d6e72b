"""Collect, curate, warehouse and analyse the posts and comments of online communities on Spark."""

__version__ = "0.1.0"
