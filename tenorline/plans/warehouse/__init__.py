"""Publish capital loads to the warehouse star schema and build reports from it."""
