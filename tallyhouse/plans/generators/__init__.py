"""Generators for reproducible synthetic shop data at any scale."""
