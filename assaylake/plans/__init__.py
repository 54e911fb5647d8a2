"""Batch jobs that read lake tables, apply operators and write the results back."""
