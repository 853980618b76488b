"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark: late data is always processed, so results don't depend on arrival order or
micro-batch boundaries.
"""
