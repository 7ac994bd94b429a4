"""Batch jobs that read raw input and write tables or files."""
