"""Structured Streaming jobs over arriving invoice lines and export files."""
