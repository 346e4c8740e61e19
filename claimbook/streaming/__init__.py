"""Structured Streaming jobs that keep tables current between month-end closes."""
