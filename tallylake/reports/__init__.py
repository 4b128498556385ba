"""Read-only analyses of sales, customers and data quality."""
