"""Readers and writers for the data lake, the warehouse and external databases."""
