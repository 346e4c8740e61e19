"""Finance reports, implemented as functions over layer tables and parameterized by thresholds and periods."""
