"""Structured Streaming jobs: continuous scoring with model refresh, and cumulative drift."""
