"""Metric views: define dimensions and measures once, then query them by name at any grain."""
