"""Structured Streaming jobs.

Each job takes a streaming DataFrame and returns a ``DataStreamWriter`` with its checkpoint location
set. The caller chooses the trigger and starts the query. No job uses a watermark, because
late-arriving reports must be included even if they cover a period ten years ago.
"""
