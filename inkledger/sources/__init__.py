"""Readers and writers: response pages, CSV snapshots, JSON batches, the file archive, tables and databases."""
