"""Data quality checks, and the quality gate that stops a run when a required check fails."""
