"""DataFrame-to-DataFrame operators: joins, splits, effect models, smoothing and search."""
