"""Structured Streaming sources, word-count transforms and sinks.

The transforms are plain DataFrame functions, so the same code serves a
bounded table and an unbounded stream.
"""

__all__ = [
]
