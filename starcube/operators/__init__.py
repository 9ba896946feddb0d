"""Generic relational operators: dense keys, constraint checks and the cube."""
