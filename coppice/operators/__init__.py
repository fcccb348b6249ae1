"""DataFrame transformations that prepare, balance, split and evaluate tabular data."""
