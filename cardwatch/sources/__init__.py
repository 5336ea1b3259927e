"""Sources of cardwatch."""
