"""Structured Streaming jobs that keep reports current while rows arrive."""
