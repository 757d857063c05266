"""Jobs: each takes (spark, root, **params) and returns a DataFrame."""
