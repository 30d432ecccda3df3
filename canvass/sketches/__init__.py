"""Mergeable data sketches for approximate aggregation."""
