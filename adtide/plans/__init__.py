"""Jobs: each reads its input tables from a folder and returns the result DataFrame."""
