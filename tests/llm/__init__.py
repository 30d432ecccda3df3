"""Tests for the corpus operators. All texts, labels and chat turns are synthetic."""
