"""Structured Streaming jobs over arriving timesheet upload files."""
