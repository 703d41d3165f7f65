"""Structured Streaming versions of the batch loads, for ingesting data as it arrives."""
