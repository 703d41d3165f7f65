"""Batch jobs that compose operators, readers and writers into load and conversion pipelines."""
