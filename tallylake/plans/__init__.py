"""Data pipelines for the lake's bronze, silver, gold and serving layers."""
