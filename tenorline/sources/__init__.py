"""Readers for load-versioned input tables and restart-safe writers for output tables."""
