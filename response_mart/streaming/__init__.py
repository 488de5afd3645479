"""Structured Streaming jobs: file ingestion and change-feed processing.

Every stream keeps a durable checkpoint under a folder the caller passes, so
a stopped query restarts where it left off without losing or repeating input.
"""
