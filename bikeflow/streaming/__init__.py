"""Structured Streaming jobs: the same models kept current as trips or archives arrive."""
