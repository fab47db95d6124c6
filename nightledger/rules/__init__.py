"""Fraud detection rules and the lookups that enrich transactions with cardholder and location."""
