"""Text corpus preparation for language model training: filter, deduplicate, score and pack.

Nothing else in the library imports this package.
"""
