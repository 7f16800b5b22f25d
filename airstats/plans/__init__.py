"""Batch jobs: transform, load, the combined pipeline, and maintenance of stored flight records."""
