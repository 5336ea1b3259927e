"""Plans of cardwatch."""
