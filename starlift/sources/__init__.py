"""Readers and writers: text files, the schema catalog, versioned tables and databases."""
