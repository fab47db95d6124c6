"""Utilities for migrating from a legacy warehouse."""
