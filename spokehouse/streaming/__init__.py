"""Structured Streaming jobs that incrementally update stored tables.

The jobs do not use watermarks, because late data must never be dropped. Each job can be stopped at any point and
restarted without losing or duplicating rows.
"""
