"""The bronze, silver and gold layers: how each table is derived, stored and refreshed."""
