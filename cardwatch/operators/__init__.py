"""Operators of cardwatch."""
