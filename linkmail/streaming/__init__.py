"""Structured Streaming jobs that incrementally update store tables.

No job sets a watermark, because the archive must accept arbitrarily late data.
"""
