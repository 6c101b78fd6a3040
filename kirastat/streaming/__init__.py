"""Structured Streaming jobs: streaming listing dedup and streaming request scoring."""
