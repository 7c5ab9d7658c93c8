"""Structured Streaming jobs that keep warehouse tables current as source rows land."""

__all__ = [
]
