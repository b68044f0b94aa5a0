"""Declared table schemas, readers and sinks."""
