"""Readers for the warehouse's data sources: tables, daily files and databases."""
