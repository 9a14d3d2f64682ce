"""Structured Streaming jobs over arriving reading and alert files."""
