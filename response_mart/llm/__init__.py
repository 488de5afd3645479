"""Operators that turn a crawled text corpus into training data."""
