"""Structured Streaming versions of the visit, lead and attribution jobs."""
