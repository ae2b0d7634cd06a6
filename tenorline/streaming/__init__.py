"""Streaming jobs that incrementally update tables, regardless of load arrival order or micro-batch boundaries.

Corrections can arrive months late and must still be applied, so no watermark could safely evict state. State is
therefore stored in partitioned tables instead of the executors' state stores, and each micro-batch reads and
rewrites only the affected partitions.
"""
