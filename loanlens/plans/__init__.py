"""The named jobs, each a function of (spark, root folder) returning a DataFrame."""
