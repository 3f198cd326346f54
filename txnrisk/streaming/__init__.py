"""Structured Streaming over landing folders of transaction files."""

__all__ = []
