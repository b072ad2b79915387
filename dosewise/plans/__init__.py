"""Jobs: each reads the plant tables from a folder and returns a DataFrame."""
