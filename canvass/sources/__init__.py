"""Storage I/O and clients for remote services."""
