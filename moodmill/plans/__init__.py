"""Named jobs over a data set folder: each takes ``(spark, root)`` and returns a DataFrame."""
