"""Schemas, readers and writers of the restaurant tables."""
