"""Structured Streaming jobs that keep intake counts and summaries current as flight files land."""
