"""The retail pipeline and its jobs, each a function of (spark, data folder)."""
