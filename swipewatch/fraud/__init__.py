"""Fraud detection rules and the report that collects their hits."""
