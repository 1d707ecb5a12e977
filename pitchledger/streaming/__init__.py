"""Structured Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter``, so the caller chooses the source and the
trigger. No job uses a watermark, because corrections and duplicates must be handled however late they arrive.
"""
