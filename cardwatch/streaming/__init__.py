"""Streaming of cardwatch."""
