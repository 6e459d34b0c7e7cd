"""Batch jobs. Each takes DataFrames and settings, stores its results in a folder, and returns them."""
