"""Readers of delivered files and stored tables, their schemas, and sinks."""
