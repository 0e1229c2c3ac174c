"""Building blocks that keep a job parallel when its data is large, ordered or skewed."""
