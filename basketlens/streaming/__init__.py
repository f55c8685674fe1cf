"""Structured Streaming versions of the reports and the cleaning step."""
