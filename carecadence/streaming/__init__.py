"""Structured Streaming jobs: landing replicated rows once each, and running counts."""
