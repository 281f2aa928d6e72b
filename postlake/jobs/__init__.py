"""Batch jobs: each reads one pipeline stage, writes the next and reports the result."""
