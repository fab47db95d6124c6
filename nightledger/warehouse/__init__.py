"""Warehouse storage layer: tables, watermarks and commits."""
