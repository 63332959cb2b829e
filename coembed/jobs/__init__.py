"""Batch jobs that read inputs and write results. They never overwrite or delete existing files."""
