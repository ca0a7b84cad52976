"""Structured Streaming jobs (see ``live``)."""
