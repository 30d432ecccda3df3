"""Candidate retrieval and allocation strategies that do not need a remote recommender."""
