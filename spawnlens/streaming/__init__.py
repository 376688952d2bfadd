"""Structured Streaming jobs that keep summaries, the kept carcass table and archives current."""
