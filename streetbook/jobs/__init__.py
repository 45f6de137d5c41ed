"""Batch jobs that update a store: loading, merging, indexing and logging."""
