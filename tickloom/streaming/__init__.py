"""Streaming jobs that converge to the batch result, regardless of how late data arrives."""
