"""Structured Streaming jobs that keep lake tables current as input files arrive."""
