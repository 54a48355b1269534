"""Structured Streaming jobs that land and watch the event topic."""
