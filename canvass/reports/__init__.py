"""Read-only reports on data quality, delivery, capacity and conversion."""
