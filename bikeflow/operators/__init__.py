"""DataFrame-in, DataFrame-out operators of the trip pipeline."""
