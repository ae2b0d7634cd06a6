"""Runtime utilities: Spark session setup, shared scratch storage and concurrent Spark actions."""
