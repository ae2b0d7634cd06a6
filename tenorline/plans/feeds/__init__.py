"""Raw feed management: ingestion, validation, current snapshots, history and profiling."""
