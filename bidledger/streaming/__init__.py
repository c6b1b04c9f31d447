"""Structured Streaming jobs that incrementally update tables as exports arrive.

No job uses a watermark: exports restate tenders from years ago, and late data must never be dropped.
Results do not depend on arrival order, batch boundaries or restarts.
"""
