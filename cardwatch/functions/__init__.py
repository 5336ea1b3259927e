"""Functions of cardwatch."""
