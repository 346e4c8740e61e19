"""Multi-step pipelines over a stored schema: the initial load, the month-end close and the monthly workflow."""
