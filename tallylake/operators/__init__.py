"""Reusable DataFrame transformations for flows and reports."""
